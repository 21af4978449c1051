WITH requests AS (
    SELECT subscription_id,
           count(*) OVER (PARTITION BY subscription_id, user_id) > 1
           OR NOT EXISTS (FROM subscriptions s WHERE s.subscription_id = c.subscription_id)
           OR NOT EXISTS (FROM users u WHERE u.user_id = c.user_id)
           OR EXISTS (FROM subscription_seats s
                      WHERE s.subscription_id = c.subscription_id AND s.user_id = c.user_id) AS bad
    FROM (SELECT DISTINCT * FROM seat_changes) c
    WHERE change_type = 'ASSIGN' AND subscription_id IS NOT NULL
)
SELECT subscription_id, count(*) AS batch_rows, count(*) FILTER (bad) AS bad_rows,
       bad_rows = 0 AS accepted, coalesce(max(held), 0) + if(accepted, batch_rows, 0) AS seats_after
FROM requests
LEFT JOIN (SELECT subscription_id, count(*) AS held FROM subscription_seats GROUP BY ALL)
    USING (subscription_id)
GROUP BY subscription_id
