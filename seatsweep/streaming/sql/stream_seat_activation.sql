SELECT change_id, c.subscription_id, c.user_id, changed_at, min(received_at) AS first_ping_at,
       count(received_at) > 0 AS activated
FROM seat_changes c
LEFT JOIN usage_feed f ON f.subscription_id = c.subscription_id AND f.user_id = c.user_id
    AND epoch_us(received_at) - epoch_us(changed_at) BETWEEN 0 AND 168 * 3600000000
WHERE change_type = 'ASSIGN' AND c.subscription_id IS NOT NULL AND c.user_id IS NOT NULL
GROUP BY ALL
