SELECT user_id, list(business_id ORDER BY rank) AS ranked FROM recs GROUP BY user_id
