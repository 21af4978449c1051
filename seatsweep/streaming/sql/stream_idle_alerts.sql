SELECT subscription_id, user_id, event_date AS last_used_date, event_date + 61 AS idle_from,
       lead(event_date) OVER (PARTITION BY subscription_id, user_id ORDER BY event_date)
           AS resumed_on
FROM (
    SELECT DISTINCT subscription_id, user_id, event_date
    FROM usage_events JOIN subscription_seats USING (subscription_id, user_id)
    WHERE event_date <= DATE '2024-06-30'
)
QUALIFY idle_from <= DATE '2024-06-30' AND (resumed_on IS NULL OR resumed_on > idle_from)
