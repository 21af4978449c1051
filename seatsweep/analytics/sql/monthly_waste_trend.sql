WITH months AS (
    SELECT last_day(DATE '2023-09-01' + to_months(range::INTEGER)) AS month_end FROM range(10)
),
counts AS (
    SELECT s.subscription_id, month_end, count(*) AS seats,
           count(*) - count(*) FILTER (event_date >= month_end - 60) AS unused
    FROM (FROM subscription_seats JOIN months ON assigned_at <= month_end) s
    ASOF LEFT JOIN usage_events e ON s.subscription_id = e.subscription_id
        AND s.user_id = e.user_id AND month_end >= event_date
    GROUP BY ALL
)
SELECT month_end, category, sum(seats)::BIGINT AS total_seats, sum(unused)::BIGINT AS idle_seats,
       coalesce(sum((2 * cents * unused + divisor) // (2 * divisor) * signed_cent), 0)
           ::DECIMAL(20, 2) AS wasted_spend
FROM counts JOIN priced USING (subscription_id) JOIN tools USING (tool_id)
GROUP BY month_end, category
