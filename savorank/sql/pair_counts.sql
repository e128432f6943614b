SELECT 'user' AS side, user_id AS id, count(*) AS n_pairs, sum(label) AS n_positive FROM pairs GROUP BY user_id
UNION ALL
SELECT 'venue', business_id, count(*), sum(label) FROM pairs GROUP BY business_id
