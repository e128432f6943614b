SELECT user_id, CAST(rank AS INT) AS rank, business_id, score FROM (
    SELECT u.user_id, i.business_id, list_dot_product(u.p, i.q) AS score,
           row_number() OVER (PARTITION BY u.user_id ORDER BY list_dot_product(u.p, i.q) DESC, i.business_id) AS rank
    FROM catalog_users u, catalog_items i
    WHERE NOT EXISTS (SELECT 1 FROM dated d WHERE d.split = 'train1' AND d.user_id = u.user_id
                                              AND d.business_id = i.business_id))
WHERE rank <= 10
