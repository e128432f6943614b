SELECT split, count(DISTINCT user_id) AS n_users, count(DISTINCT business_id) AS n_items,
       count(*) AS n_pairs, sum(label) AS n_positive
FROM dated GROUP BY split
