SELECT user_id, count(*) AS n_rows, sum(label) AS n_positive FROM ranking GROUP BY user_id
