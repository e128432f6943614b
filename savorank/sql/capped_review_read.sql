SELECT review_id, user_id, business_id, stars FROM venue_reviews LIMIT 10000000
