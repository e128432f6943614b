SELECT user_id, business_id, score, rank, 0 AS label FROM mined WHERE pool = 'train1' AND label = 0
