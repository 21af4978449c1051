SELECT tool_id, event_date, count(DISTINCT ping_id) AS pings,
       count(DISTINCT user_id) AS active_users
FROM dated_feed JOIN subscriptions USING (subscription_id)
WHERE user_id IS NOT NULL AND received_day - event_date BETWEEN 0 AND 7
GROUP BY ALL
