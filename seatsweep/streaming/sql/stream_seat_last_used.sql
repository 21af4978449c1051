SELECT subscription_id, user_id, max(event_date) AS last_used_date,
       count(DISTINCT event_id) AS event_count
FROM subscription_seats LEFT JOIN usage_events USING (subscription_id, user_id)
GROUP BY ALL
