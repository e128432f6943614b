, hits AS (
    SELECT user_id, pos, label, sum(label) OVER (PARTITION BY user_id ORDER BY pos) AS hits_upto FROM top_test
), ap_users AS (
    SELECT h.user_id, any_value(r.n_positive) AS n_positive,
           CASE WHEN any_value(r.n_positive) > 0
                THEN sum(CASE WHEN h.label = 1 AND h.pos <= 10 THEN h.hits_upto / h.pos ELSE 0 END)
                     / least(any_value(r.n_positive), 10) ELSE 0 END AS ap
    FROM hits h JOIN (SELECT user_id, sum(label) AS n_positive FROM test_scored GROUP BY user_id) r
      ON r.user_id = h.user_id
    GROUP BY h.user_id
)
SELECT * FROM ap_users
