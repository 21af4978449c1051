SELECT subscription_id, s.status AS previous_status, 'ACTIVE' AS status,
       s.status <> 'ACTIVE' AS changed
FROM subscriptions s
