, candidates50 AS (
    SELECT user_id, business_id FROM (
        SELECT u.user_id, i.business_id,
               row_number() OVER (PARTITION BY u.user_id ORDER BY list_dot_product(u.p, i.q) DESC, i.business_id) AS rank
        FROM catalog_users u, catalog_items i)
    WHERE rank <= 50
),
liked_test AS (
    SELECT DISTINCT user_id, business_id FROM dated WHERE split = 'test' AND label = 1
),
per_user AS (
    SELECT l.user_id, count(c.business_id)::DOUBLE / count(*) AS recall
    FROM liked_test l
    LEFT JOIN candidates50 c ON c.user_id = l.user_id AND c.business_id = l.business_id
    GROUP BY l.user_id
)
SELECT avg(recall) AS mean_recall, count(*) AS n_users FROM per_user
