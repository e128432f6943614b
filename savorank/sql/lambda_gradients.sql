, ranked_rows AS (
    SELECT source, user_id, business_id, label,
           1 / log2(1 + row_number() OVER (PARTITION BY user_id ORDER BY business_id, source)) AS disc
    FROM ranking
), ideal AS (
    SELECT user_id, sum(1 / log2(1 + r)) AS idcg FROM (
        SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY business_id) AS r FROM ranking WHERE label = 1)
    GROUP BY user_id
), pair_terms AS (
    SELECT a.source, a.user_id, a.business_id,
           sum(CASE WHEN a.label = 1 AND b.label = 0 THEN 0.5 * abs(a.disc - b.disc) / i.idcg
                    WHEN a.label = 0 AND b.label = 1 THEN -0.5 * abs(a.disc - b.disc) / i.idcg ELSE 0 END) AS gradient,
           sum(CASE WHEN a.label <> b.label THEN 0.25 * abs(a.disc - b.disc) / i.idcg ELSE 0 END) AS hessian
    FROM ranked_rows a JOIN ranked_rows b ON b.user_id = a.user_id
    JOIN ideal i ON i.user_id = a.user_id
    GROUP BY a.source, a.user_id, a.business_id
)
SELECT r.source, r.user_id, r.business_id, r.label, coalesce(p.gradient, 0.0) AS gradient,
       coalesce(p.hessian, 0.0) AS hessian
FROM ranked_rows r LEFT JOIN pair_terms p
  ON p.source = r.source AND p.user_id = r.user_id AND p.business_id = r.business_id
