SELECT subscription_id, user_id, greatest(s.last_used_date, max(event_date)) AS last_used_date,
       greatest(s.last_used_date, max(event_date)) IS DISTINCT FROM s.last_used_date AS advanced
FROM seat_use s LEFT JOIN dated_feed USING (subscription_id, user_id)
GROUP BY subscription_id, user_id, s.last_used_date
