SELECT subscription_id, count(DISTINCT seat_id) AS total_seats,
       count(DISTINCT seat_id) FILTER (event_id IS NOT NULL) AS used_seats,
       count(event_id) AS seat_events, max(event_date) AS last_used_date
FROM subscription_seats LEFT JOIN usage_events USING (subscription_id, user_id)
GROUP BY subscription_id
