WITH audits(as_of, received_until) AS (
    VALUES (DATE '2024-07-14', DATE '2024-07-14'), (DATE '2024-07-28', DATE 'infinity')
),
stored AS (
    SELECT as_of, subscription_id, user_id, event_date FROM audits, usage_events
    UNION ALL
    SELECT as_of, subscription_id, user_id, event_date
    FROM audits, judged_feed
    WHERE valid AND received_day <= received_until
    GROUP BY as_of, subscription_id, user_id, event_date, ping_id, event_type
),
recent AS (
    SELECT DISTINCT as_of, subscription_id, user_id, true AS used
    FROM stored
    WHERE event_date >= as_of - 60
),
counts AS (
    SELECT as_of, subscription_id, status,
           count(seat_id) AS total_seats, count(seat_id) - count(used) AS idle_seats
    FROM (FROM audits, subscriptions)
    LEFT JOIN subscription_seats USING (subscription_id)
    LEFT JOIN recent USING (as_of, subscription_id, user_id)
    GROUP BY ALL
)
SELECT as_of, subscription_id, coalesce(n, 0) AS stored_events, total_seats, idle_seats,
       if(status = 'ACTIVE' AND bool_or(total_seats BETWEEN 1 AND 2 * idle_seats) OVER so_far,
          'UNDER_REVIEW', status) AS status
FROM counts
LEFT JOIN (SELECT as_of, subscription_id, count(*) AS n FROM stored GROUP BY ALL)
    USING (as_of, subscription_id)
WINDOW so_far AS (PARTITION BY subscription_id ORDER BY as_of)
