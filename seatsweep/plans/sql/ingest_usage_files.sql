SELECT received_day, count(*) AS rows_read, count(*) FILTER (NOT valid) AS rejected,
       count(*) FILTER (valid AND arrival = 1) AS appended,
       count(*) FILTER (valid AND arrival > 1) AS repeated
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY ping_id, subscription_id, user_id, event_date, event_type ORDER BY received_at
    ) AS arrival
    FROM judged_feed
)
GROUP BY received_day
