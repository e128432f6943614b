SELECT user_id, feature, value FROM (
    UNPIVOT (SELECT user_id, CAST(review_count AS DOUBLE) AS review_count, CAST(useful AS DOUBLE) AS useful,
                    CAST(funny AS DOUBLE) AS funny, CAST(cool AS DOUBLE) AS cool, CAST(fans AS DOUBLE) AS fans,
                    CAST(average_stars AS DOUBLE) AS average_stars, CAST(compliment_hot AS DOUBLE) AS compliment_hot,
                    CAST(compliment_cool AS DOUBLE) AS compliment_cool FROM profiles)
    ON review_count, useful, funny, cool, fans, average_stars, compliment_hot, compliment_cool
    INTO NAME feature VALUE value)
WHERE value IS NOT NULL AND value <> 0
