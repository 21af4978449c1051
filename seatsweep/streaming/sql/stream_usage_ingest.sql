SELECT DISTINCT ping_id, subscription_id, user_id, event_date, event_type
FROM judged_feed
WHERE valid
