WITH recent AS (
    SELECT DISTINCT subscription_id, user_id, true AS used
    FROM (FROM usage_events UNION ALL BY NAME FROM dated_feed)
    WHERE event_date >= DATE '2024-05-29'
),
counts AS (
    SELECT subscription_id, count(*) AS total_seats, count(*) - count(used) AS idle_seats
    FROM subscription_seats LEFT JOIN recent USING (subscription_id, user_id)
    GROUP BY subscription_id
)
SELECT counts.*,
       ((2 * cents * idle_seats + divisor) // (2 * divisor) * signed_cent)::DECIMAL(20, 2)
           AS wasted_spend,
       status = 'ACTIVE' AND idle_seats >= total_seats * 0.5 AS would_flag
FROM counts JOIN priced USING (subscription_id)
