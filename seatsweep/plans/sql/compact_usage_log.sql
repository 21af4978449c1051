SELECT subscription_id, user_id, date_trunc('month', event_date)::DATE AS month_start,
       count(*) AS event_count, count(DISTINCT event_date) AS active_days,
       min(event_date) AS first_date, max(event_date) AS last_date
FROM usage_events
GROUP BY ALL
