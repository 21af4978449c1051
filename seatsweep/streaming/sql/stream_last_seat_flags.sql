WITH log AS (
    SELECT subscription_id, user_id, 0 AS step, 'ASSIGN' AS change_type FROM subscription_seats
    UNION ALL
    SELECT subscription_id, user_id, step, change_type FROM valid_seat_changes
),
holders_before AS (
    SELECT c.change_id, c.subscription_id, c.user_id, c.changed_at, log.user_id AS holder
    FROM valid_seat_changes c
    JOIN log ON log.subscription_id = c.subscription_id AND log.step < c.step
    WHERE c.change_type = 'REMOVE'
    GROUP BY ALL
    HAVING arg_max(log.change_type, log.step) = 'ASSIGN'
)
SELECT change_id, subscription_id, user_id, changed_at
FROM holders_before
GROUP BY ALL
HAVING bool_and(holder = user_id)
