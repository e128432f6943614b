, liked AS (SELECT user_id, business_id FROM dated WHERE split = 'test' AND label = 1),
hit_rows AS (
    SELECT r.user_id, r.rank, CAST(l.user_id IS NOT NULL AS INT) AS hit FROM recs r
    LEFT JOIN liked l ON l.user_id = r.user_id AND l.business_id = r.business_id
),
ap_users AS (
    SELECT h.user_id,
           coalesce(sum(CASE WHEN h.hit = 1 THEN h.upto / h.rank END), 0)
             / greatest(least(any_value(coalesce(n.r, 0)), 10), 1) AS ap
    FROM (SELECT *, sum(hit) OVER (PARTITION BY user_id ORDER BY rank) AS upto FROM hit_rows) h
    LEFT JOIN (SELECT user_id, count(*) AS r FROM liked GROUP BY user_id) n ON n.user_id = h.user_id
    GROUP BY h.user_id
)
SELECT avg(ap) AS map, count(*) AS n_users FROM ap_users
