WITH thresholds AS (SELECT unnest([14, 30, 60, 90, 120, 180]) AS idle_days),
counts AS (
    SELECT idle_days, subscription_id, count(*) AS seats,
           seats - count(*) FILTER (last_used_date >= DATE '2024-06-30' - idle_days) AS unused
    FROM seat_use, thresholds
    GROUP BY idle_days, subscription_id
)
SELECT idle_days, coalesce(sum(unused), 0)::BIGINT AS idle_seats,
       count(*) FILTER (unused > 0) AS idle_subscriptions,
       coalesce(sum((2 * cents * unused + divisor) // (2 * divisor) * signed_cent), 0)
           ::DECIMAL(20, 2) AS total_wasted_spend,
       count(*) FILTER (status = 'ACTIVE' AND unused >= seats * 0.5) AS would_flag
FROM thresholds LEFT JOIN counts USING (idle_days) LEFT JOIN priced USING (subscription_id)
GROUP BY idle_days
