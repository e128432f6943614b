WITH
selected AS (
    SELECT business_id, state, latitude, longitude, stars, review_count,
           attributes.BusinessAcceptsCreditCards AS attributes_BusinessAcceptsCreditCards,
           attributes.RestaurantsPriceRange2 AS attributes_RestaurantsPriceRange2,
           attributes.GoodForKids AS attributes_GoodForKids,
           attributes.Ambience AS attributes_Ambience,
           attributes.Alcohol AS attributes_Alcohol,
           attributes.RestaurantsReservations AS attributes_RestaurantsReservations,
           attributes.NoiseLevel AS attributes_NoiseLevel
    FROM venues
    WHERE strpos(categories, 'Restaurants') > 0 AND review_count > 20 AND state = 'AZ'
      AND business_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
      AND stars IS NOT NULL AND attributes.BusinessAcceptsCreditCards IS NOT NULL
      AND attributes.RestaurantsPriceRange2 IS NOT NULL AND attributes.GoodForKids IS NOT NULL
      AND attributes.Ambience IS NOT NULL AND attributes.Alcohol IS NOT NULL
      AND attributes.RestaurantsReservations IS NOT NULL AND attributes.NoiseLevel IS NOT NULL
),
wellformed AS (
    SELECT *,
           coalesce(regexp_full_match(attributes_Ambience,
               '\{(\s*u?''[^'']*''\s*:\s*(True|False|None)\s*(,\s*u?''[^'']*''\s*:\s*(True|False|None)\s*)*|\s*)\}'),
               false) AS amb_ok
    FROM selected
),
clean AS (
    SELECT business_id, latitude, longitude, stars, review_count,
           CAST(attributes_BusinessAcceptsCreditCards = 'True' AS INT) AS attributes_BusinessAcceptsCreditCards,
           CAST(trim(attributes_RestaurantsPriceRange2) AS INT) AS attributes_RestaurantsPriceRange2,
           CAST(attributes_GoodForKids = 'True' AS INT) AS attributes_GoodForKids,
           regexp_extract(attributes_Alcohol, '(?s)''(.*)''', 1) AS attributes_Alcohol,
           CAST(attributes_RestaurantsReservations = 'True' AS INT) AS attributes_RestaurantsReservations,
           regexp_extract(attributes_NoiseLevel, '(?s)''(.*)''', 1) AS attributes_NoiseLevel,
           CAST(coalesce(regexp_extract_all(attributes_Ambience, 'u?''romantic''\s*:\s*(True|False|None)', 1)[-1] = 'True', false) AS INT) AS romantic,
           CAST(coalesce(regexp_extract_all(attributes_Ambience, 'u?''intimate''\s*:\s*(True|False|None)', 1)[-1] = 'True', false) AS INT) AS intimate,
           CAST(coalesce(regexp_extract_all(attributes_Ambience, 'u?''classy''\s*:\s*(True|False|None)', 1)[-1] = 'True', false) AS INT) AS classy,
           CAST(coalesce(regexp_extract_all(attributes_Ambience, 'u?''hipster''\s*:\s*(True|False|None)', 1)[-1] = 'True', false) AS INT) AS hipster,
           CAST(coalesce(regexp_extract_all(attributes_Ambience, 'u?''divey''\s*:\s*(True|False|None)', 1)[-1] = 'True', false) AS INT) AS divey,
           CAST(coalesce(regexp_extract_all(attributes_Ambience, 'u?''touristy''\s*:\s*(True|False|None)', 1)[-1] = 'True', false) AS INT) AS touristy,
           CAST(coalesce(regexp_extract_all(attributes_Ambience, 'u?''trendy''\s*:\s*(True|False|None)', 1)[-1] = 'True', false) AS INT) AS trendy,
           CAST(coalesce(regexp_extract_all(attributes_Ambience, 'u?''upscale''\s*:\s*(True|False|None)', 1)[-1] = 'True', false) AS INT) AS upscale,
           CAST(coalesce(regexp_extract_all(attributes_Ambience, 'u?''casual''\s*:\s*(True|False|None)', 1)[-1] = 'True', false) AS INT) AS casual
    FROM wellformed
    WHERE amb_ok
      AND regexp_full_match(attributes_RestaurantsPriceRange2, '\s*[+-]?[0-9]+\s*')
      AND regexp_matches(attributes_Alcohol, '(?s)''.*''')
      AND regexp_matches(attributes_NoiseLevel, '(?s)''.*''')
),
ratings_dated AS (
    SELECT DISTINCT ON (review_id) review_id, user_id, business_id, stars, "date"
    FROM venue_reviews
    WHERE business_id IN (SELECT business_id FROM clean)
),
ratings AS (
    SELECT review_id, user_id, business_id, stars FROM ratings_dated
),
profiles AS (
    SELECT * FROM reviewers
    WHERE review_count > 30 AND user_id IN (SELECT user_id FROM ratings)
),
pairs_all AS (
    SELECT user_id, business_id, avg(stars) AS rating, count(*) AS n_reviews,
           CAST(avg(stars) >= 4 AS INT) AS label, max("date") AS last_date
    FROM ratings_dated
    WHERE stars IS NOT NULL
    GROUP BY user_id, business_id
),
pairs AS (
    SELECT user_id, business_id, rating, n_reviews, label FROM pairs_all
),
dated AS (
    SELECT user_id, business_id, rating, label, last_date,
           CASE WHEN last_date < TIMESTAMPTZ '2021-01-01 00:00:00+00' THEN 'train1'
                WHEN last_date < TIMESTAMPTZ '2023-01-01 00:00:00+00' THEN 'train2'
                ELSE 'test' END AS split
    FROM pairs_all
),
folded AS (
    SELECT d.user_id, d.business_id, d.label, d.split,
           list_dot_product(list_transform(u.factors, lambda x: x + u.bias),
                            list_transform(v.factors, lambda x: x + v.bias)) AS score
    FROM dated d
    JOIN reviewer_vectors u ON u.user_id = d.user_id
    JOIN venue_vectors v ON v.business_id = d.business_id
),
test_scored AS (
    SELECT user_id, business_id, label, score FROM folded WHERE split = 'test'
),
top_test AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, business_id) AS pos
    FROM test_scored
),
edges AS (
    SELECT DISTINCT user_id, f AS friend_id
    FROM (SELECT user_id, trim(unnest(string_split(friends, ',')), concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13))) AS f
          FROM reviewers WHERE friends <> 'None')
    WHERE length(f) > 0
),
flagged AS (
    SELECT d.user_id, d.business_id, d.split,
           CAST(EXISTS (SELECT 1 FROM edges e JOIN ratings r ON r.user_id = e.friend_id
                        WHERE e.user_id = d.user_id AND r.business_id = d.business_id) AS INT) AS friend_visited
    FROM dated d
),
features AS (
    SELECT d.user_id, d.business_id, d.split, d.label,
           p.review_count AS user_review_count, p.useful, p.funny, p.cool, p.fans, p.average_stars,
           p.compliment_hot, p.compliment_cool, f.friend_visited,
           c.stars AS business_stars, c.review_count AS review_count_business,
           c.attributes_RestaurantsPriceRange2 AS price_range, c.attributes_GoodForKids AS good_for_kids,
           c.romantic, c.intimate, c.classy, c.hipster, c.divey, c.trendy, c.upscale, c.casual,
           c.attributes_Alcohol AS alcohol, c.attributes_NoiseLevel AS noise_level
    FROM dated d
    LEFT JOIN profiles p ON p.user_id = d.user_id
    LEFT JOIN flagged f ON f.user_id = d.user_id AND f.business_id = d.business_id
    LEFT JOIN clean c ON c.business_id = d.business_id
),
cold_ok AS (
    SELECT user_id, business_id, label, split FROM dated
    WHERE split <> 'train1'
      AND user_id IN (SELECT user_id FROM dated WHERE split = 'train1')
      AND business_id IN (SELECT business_id FROM dated WHERE split = 'train1')
),
pool_scored AS (
    SELECT 'train1' AS pool, f.user_id, f.business_id, f.label, f.score FROM folded f
    WHERE f.split = 'train1' AND f.user_id IN (SELECT user_id FROM profiles)
    UNION ALL
    SELECT 'train2', f.user_id, f.business_id, f.label, f.score FROM folded f
    JOIN cold_ok c ON c.user_id = f.user_id AND c.business_id = f.business_id
    WHERE c.split = 'train2'
),
mined AS (
    SELECT pool, user_id, business_id, score, CAST(rank AS INT) AS rank, label FROM (
        SELECT *, row_number() OVER (PARTITION BY pool, user_id ORDER BY score DESC, business_id) AS rank
        FROM pool_scored)
    WHERE (pool = 'train1' AND rank <= 5) OR (pool = 'train2' AND rank <= 10)
),
ranking AS (
    SELECT m.source, m.user_id, m.business_id, m.label, f.* EXCLUDE (user_id, business_id, split, label)
    FROM (SELECT 'train1' AS source, user_id, business_id, 0 AS label FROM mined WHERE pool = 'train1' AND label = 0
          UNION ALL
          SELECT 'train2', user_id, business_id, label FROM mined WHERE pool = 'train2') m
    LEFT JOIN features f ON f.user_id = m.user_id AND f.business_id = m.business_id
),
catalog_users AS (
    SELECT u.user_id, list_transform(u.factors, lambda x: x + u.bias) AS p
    FROM reviewer_vectors u WHERE u.user_id IN (SELECT user_id FROM dated WHERE split = 'test')
),
catalog_items AS (
    SELECT v.business_id, list_transform(v.factors, lambda x: x + v.bias) AS q FROM venue_vectors v
),
recs AS (
    SELECT user_id, CAST(rank AS INT) AS rank, business_id, score FROM (
        SELECT u.user_id, i.business_id, list_dot_product(u.p, i.q) AS score,
               row_number() OVER (PARTITION BY u.user_id ORDER BY list_dot_product(u.p, i.q) DESC, i.business_id) AS rank
        FROM catalog_users u, catalog_items i)
    WHERE rank <= 10
)
