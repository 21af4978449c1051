SELECT tool_id, event_date + age::INTEGER AS report_date,
       count(DISTINCT user_id) FILTER (age = 0) AS users_today,
       count(DISTINCT user_id) FILTER (age <= 6) AS users_week,
       count(DISTINCT user_id) AS users_window
FROM usage_events JOIN subscriptions USING (subscription_id), range(61) ages(age)
WHERE report_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
GROUP BY tool_id, report_date
