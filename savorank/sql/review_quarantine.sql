, distinct_reviews AS (
    SELECT DISTINCT ON (review_id) review_id, user_id, business_id, stars FROM venue_reviews
)
SELECT review_id, 'null_stars' AS reason FROM distinct_reviews WHERE stars IS NULL
UNION ALL
SELECT review_id, 'bad_stars' FROM distinct_reviews WHERE stars IS NOT NULL AND stars NOT IN (1, 2, 3, 4, 5)
UNION ALL
SELECT review_id, 'unknown_venue' FROM distinct_reviews WHERE business_id NOT IN (SELECT business_id FROM venues)
UNION ALL
SELECT review_id, 'unknown_user' FROM distinct_reviews WHERE user_id NOT IN (SELECT user_id FROM reviewers)
