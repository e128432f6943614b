SELECT 'user' AS side, user_id AS id, bias, factors FROM reviewer_vectors
UNION ALL
SELECT 'venue', business_id, bias, factors FROM venue_vectors
