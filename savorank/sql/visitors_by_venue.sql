SELECT business_id, list_sort(list(DISTINCT user_id)) AS visitors, count(DISTINCT user_id) AS n_visitors
FROM ratings GROUP BY business_id
