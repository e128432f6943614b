SELECT avg(least(10, r) / 10.0) AS mean_ceiling, count(*) AS n_users FROM (
    SELECT user_id, sum(label) AS r FROM dated WHERE split = 'test' GROUP BY user_id) WHERE r > 0
