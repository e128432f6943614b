SELECT 'user' AS side, id, row_number() OVER (ORDER BY id) - 1 AS idx
FROM (SELECT DISTINCT user_id AS id FROM dated WHERE split = 'train1')
UNION ALL
SELECT 'venue', id, row_number() OVER (ORDER BY id) - 1
FROM (SELECT DISTINCT business_id AS id FROM dated WHERE split = 'train1')
