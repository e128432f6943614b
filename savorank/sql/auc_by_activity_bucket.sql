, pair_wins AS (
    SELECT p.user_id, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS wins
    FROM test_scored p JOIN test_scored n ON n.user_id = p.user_id AND p.label = 1 AND n.label = 0
    GROUP BY p.user_id
), class_counts AS (
    SELECT user_id, sum(label) AS n_positive, sum(1 - label) AS n_negative FROM test_scored GROUP BY user_id
), per_user AS (
    SELECT c.user_id, w.wins / (c.n_positive * c.n_negative) AS auc
    FROM class_counts c JOIN pair_wins w ON w.user_id = c.user_id
    WHERE c.n_positive > 0 AND c.n_negative > 0
), activity AS (
    SELECT user_id, count(*) AS n_pairs FROM dated GROUP BY user_id
)
SELECT CASE WHEN a.n_pairs >= 50 THEN 50 WHEN a.n_pairs >= 20 THEN 20 WHEN a.n_pairs >= 10 THEN 10
            WHEN a.n_pairs >= 5 THEN 5 ELSE 1 END AS bucket_min,
       count(*) AS n_users, avg(p.auc) AS mean_auc
FROM per_user p JOIN activity a ON a.user_id = p.user_id
GROUP BY 1
