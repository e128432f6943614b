SELECT user_id, friend_id, friend_id IN (SELECT user_id FROM reviewers) AS has_profile FROM edges
