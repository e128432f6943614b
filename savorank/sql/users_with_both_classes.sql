SELECT user_id, sum(label) AS n_positive, sum(1 - label) AS n_negative
FROM dated WHERE split = 'test' GROUP BY user_id HAVING sum(label) > 0 AND sum(1 - label) > 0
