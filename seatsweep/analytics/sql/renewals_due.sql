SELECT subscription_id, team_id, tool_name, start_date,
       make_date(2024, month(start_date), day(start_date)) AS renewal_date,
       (renewal_date - DATE '2024-06-30')::INTEGER AS days_left, idle_seats, wasted_spend
FROM audited JOIN tools USING (tool_id)
WHERE status <> 'CANCELLED' AND year(start_date) < 2024 AND days_left BETWEEN 0 AND 30
