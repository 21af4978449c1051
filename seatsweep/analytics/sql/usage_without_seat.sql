SELECT subscription_id, user_id, count(*) AS event_count,
       min(event_date) AS first_date, max(event_date) AS last_date,
       max(event_date) >= DATE '2024-05-01' AS recent, s.team_id = u.team_id AS same_team
FROM usage_events
ANTI JOIN subscription_seats USING (subscription_id, user_id)
JOIN subscriptions s USING (subscription_id)
JOIN users u USING (user_id)
GROUP BY ALL
