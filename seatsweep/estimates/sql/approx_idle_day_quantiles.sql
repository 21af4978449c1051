WITH ages AS (
    SELECT category, count(*) AS used_seats,
           list_sort(list(greatest(DATE '2024-06-30' - last_used_date, 0))) AS ascending
    FROM seat_use JOIN subscriptions USING (subscription_id) JOIN tools USING (tool_id)
    WHERE last_used_date IS NOT NULL
    GROUP BY category
)
SELECT category, percentile, used_seats,
       ascending[(percentile * used_seats + 99) // 100]::INTEGER AS age_days
FROM ages, (SELECT unnest([25, 50, 75, 90, 99]) AS percentile)
