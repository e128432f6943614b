, item_counts AS (
    SELECT i.business_id, count(r.business_id) AS n
    FROM (SELECT DISTINCT business_id FROM venue_vectors) i
    LEFT JOIN recs r ON r.business_id = i.business_id
    GROUP BY i.business_id
),
ordered AS (
    SELECT n, row_number() OVER (ORDER BY n) AS pos FROM item_counts
)
SELECT count(*) AS n_catalog,
       count(*) FILTER (WHERE n > 0) AS n_recommended,
       (count(*) FILTER (WHERE n > 0))::DOUBLE / count(*) AS coverage,
       CASE WHEN sum(n) > 0
            THEN 2.0 * sum(pos * n) / (count(*) * sum(n)) - (count(*) + 1.0) / count(*) END AS gini
FROM ordered
