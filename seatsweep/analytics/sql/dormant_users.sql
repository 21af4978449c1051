SELECT user_id, u.team_id, email, count(*) AS seats, last_seen,
       coalesce(sum((2 * cents + divisor) // (2 * divisor) * signed_cent), 0)::DECIMAL(20, 2)
           AS monthly_seat_cost
FROM users u
JOIN subscription_seats USING (user_id)
JOIN priced USING (subscription_id)
LEFT JOIN (SELECT user_id, max(event_date) AS last_seen FROM usage_events GROUP BY ALL)
    USING (user_id)
WHERE last_seen IS NULL OR last_seen < DATE '2024-05-01'
GROUP BY ALL
