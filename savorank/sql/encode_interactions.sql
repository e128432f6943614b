, dict_users AS (
    SELECT id, row_number() OVER (ORDER BY id) - 1 AS idx
    FROM (SELECT DISTINCT user_id AS id FROM dated WHERE split = 'train1')
), dict_venues AS (
    SELECT id, row_number() OVER (ORDER BY id) - 1 AS idx
    FROM (SELECT DISTINCT business_id AS id FROM dated WHERE split = 'train1')
)
SELECT d.split, u.idx AS user_idx, v.idx AS item_idx, d.label
FROM dated d JOIN dict_users u ON u.id = d.user_id JOIN dict_venues v ON v.id = d.business_id
