SELECT user_id, business_id, score, rank, label FROM mined WHERE pool = 'train2'
