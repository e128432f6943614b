SELECT user_id,
       list_sort(list({'business_id': business_id, 'label': label})) AS items,
       coalesce(list_sort(list(business_id) FILTER (WHERE label = 1)), []) AS relevant,
       count(*) AS n_items, sum(label) AS n_relevant
FROM dated WHERE split = 'test' GROUP BY user_id
