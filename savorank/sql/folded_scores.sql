SELECT user_id, business_id, label, score FROM folded
