, cutoffs AS (SELECT unnest([1, 3, 5, 10]) AS k),
per_user AS (
    SELECT c.k, t.user_id,
           sum(CASE WHEN t.pos <= c.k THEN t.label / log2(t.pos + 1) ELSE 0 END) AS dcg,
           sum(CASE WHEN t.ideal_pos <= c.k THEN 1 / log2(t.ideal_pos + 1) ELSE 0 END) AS idcg
    FROM (SELECT *, CASE WHEN label = 1 THEN row_number() OVER (PARTITION BY user_id, label ORDER BY pos) END AS ideal_pos
          FROM top_test) t, cutoffs c
    GROUP BY c.k, t.user_id
)
SELECT CAST(k AS INT) AS k, avg(CASE WHEN idcg > 0 THEN dcg / idcg ELSE 0 END) AS mean_ndcg, count(*) AS n_users
FROM per_user GROUP BY k
