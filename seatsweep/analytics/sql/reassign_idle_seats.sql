WITH givers AS (
    SELECT subscription_id, user_id AS from_user_id,
           row_number() OVER (
               PARTITION BY subscription_id ORDER BY last_used_date NULLS FIRST, user_id) AS place
    FROM seat_use
    WHERE idle
),
takers AS (
    SELECT subscription_id, user_id AS to_user_id, count(*) AS recent_events,
           row_number() OVER (PARTITION BY subscription_id ORDER BY count(*) DESC, user_id) AS place
    FROM usage_events ANTI JOIN subscription_seats USING (subscription_id, user_id)
    WHERE event_date >= DATE '2024-05-01'
    GROUP BY subscription_id, user_id
)
SELECT subscription_id, from_user_id, to_user_id, recent_events
FROM givers JOIN takers USING (subscription_id, place) JOIN subscriptions USING (subscription_id)
WHERE status = 'ACTIVE'
