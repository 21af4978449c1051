SELECT subscription_id, count(*) AS total_seats, count(*) FILTER (idle) AS idle_seats
FROM seat_use
GROUP BY ALL
