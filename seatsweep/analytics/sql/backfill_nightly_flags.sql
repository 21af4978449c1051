WITH nights AS (SELECT DATE '2024-04-01' + range::INTEGER AS night FROM range(91)),
qualifying AS (
    SELECT s.subscription_id, night
    FROM (FROM subscription_seats JOIN nights ON assigned_at <= night) s
    ASOF LEFT JOIN usage_events e
        ON s.subscription_id = e.subscription_id AND s.user_id = e.user_id AND night >= event_date
    GROUP BY ALL
    HAVING count(*) FILTER (event_date >= night - 60) <= count(*) * 0.5
)
SELECT subscription_id, min(night) AS first_night, max(night) AS last_night, count(*) AS nights
FROM qualifying
GROUP BY ALL
