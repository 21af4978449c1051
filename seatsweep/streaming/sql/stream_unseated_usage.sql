SELECT subscription_id, user_id, if(status = 'CANCELLED', 'CANCELLED', 'NO_SEAT') AS reason,
       count(DISTINCT ping_id) AS pings,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM usage_feed
JOIN subscriptions USING (subscription_id)
LEFT JOIN subscription_seats USING (subscription_id, user_id)
WHERE user_id IS NOT NULL AND (status = 'CANCELLED' OR seat_id IS NULL)
GROUP BY ALL
