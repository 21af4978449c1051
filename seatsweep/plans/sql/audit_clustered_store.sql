WITH audits(as_of, stored_until) AS (
    VALUES (DATE '2024-05-31', DATE '2024-05-31'), (DATE '2024-06-30', DATE 'infinity')
),
seats_then AS (
    SELECT as_of, s.subscription_id, s.user_id,
           max(event_date) FILTER (event_date <= stored_until) AS last_use
    FROM audits, subscription_seats s
    LEFT JOIN usage_events USING (subscription_id, user_id)
    GROUP BY ALL
),
counts AS (
    SELECT as_of, subscription_id, count(*) AS total_seats,
           count(*) - count(*) FILTER (last_use >= as_of - 60) AS idle_seats,
           max(last_use) AS last_used_date
    FROM seats_then
    GROUP BY ALL
)
SELECT counts.*,
       ((2 * cents * idle_seats + divisor) // (2 * divisor) * signed_cent)::DECIMAL(20, 2)
           AS wasted_spend,
       if(status = 'ACTIVE' AND bool_or(2 * idle_seats >= total_seats) OVER so_far,
          'UNDER_REVIEW', status) AS status
FROM counts JOIN priced USING (subscription_id)
WINDOW so_far AS (PARTITION BY subscription_id ORDER BY as_of)
