SELECT d.user_id, d.business_id, d.label, list_dot_product(u.factors, v.factors) + u.bias + v.bias AS score
FROM pairs d JOIN reviewer_vectors u ON u.user_id = d.user_id JOIN venue_vectors v ON v.business_id = d.business_id
