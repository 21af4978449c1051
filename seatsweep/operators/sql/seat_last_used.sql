SELECT subscription_id, user_id, last_used_date FROM seat_use
