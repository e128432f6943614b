SELECT avg(p) AS mean_precision, count(*) AS n_users FROM (
    SELECT user_id, sum(CASE WHEN pos <= 10 THEN label ELSE 0 END) / 10.0 AS p FROM top_test GROUP BY user_id)
