WITH dates AS (
    SELECT tool_id, event_date,
           lead(event_date) OVER (PARTITION BY seat_id ORDER BY event_date) AS next_date
    FROM usage_events
    JOIN subscription_seats USING (subscription_id, user_id)
    JOIN subscriptions USING (subscription_id)
    WHERE event_date <= DATE '2024-06-30'
    GROUP BY tool_id, seat_id, event_date
)
SELECT tool_id, idle_days, count(*) AS spells, count(next_date) AS returned_spells,
       count(next_date) / count(*) AS return_rate
FROM dates, (SELECT unnest([30, 60, 90]) AS idle_days)
WHERE event_date + idle_days + 1 <= DATE '2024-06-30'
  AND (next_date IS NULL OR next_date > event_date + idle_days + 1)
GROUP BY tool_id, idle_days
