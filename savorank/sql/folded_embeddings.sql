SELECT 'user' AS side, user_id AS id, list_transform(factors, lambda x: x + bias) AS folded FROM reviewer_vectors
UNION ALL
SELECT 'venue', business_id, list_transform(factors, lambda x: x + bias) FROM venue_vectors
