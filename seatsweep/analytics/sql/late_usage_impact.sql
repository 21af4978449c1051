WITH rescues AS (
    SELECT subscription_id, count(DISTINCT user_id) AS rescued
    FROM seat_use JOIN dated_feed USING (subscription_id, user_id)
    WHERE idle AND event_date BETWEEN DATE '2024-05-01' AND DATE '2024-06-30'
    GROUP BY ALL
)
SELECT subscription_id, total_seats, idle_seats AS idle_before, idle_seats - rescued AS idle_after,
       status = 'ACTIVE' AND mostly_idle AND idle_after < total_seats * 0.5 AS wrongly_flagged
FROM audited JOIN rescues USING (subscription_id)
