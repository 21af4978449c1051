WITH prices AS (
    SELECT *, ((2 * cents + divisor) // (2 * divisor) * 0.01)::DECIMAL(20, 2) AS seat_price
    FROM priced
    WHERE status = 'ACTIVE' AND monthly_cost > 0 AND seats_purchased > 0
),
medians AS (
    SELECT tool_id, count(*) AS peers,
           list(seat_price ORDER BY seat_price)[(count(*) + 1) // 2] AS median_price
    FROM prices
    GROUP BY tool_id
)
SELECT subscription_id, tool_id, seat_price, peers, median_price,
       greatest((seat_price - median_price) * seats_purchased, 0)::DECIMAL(20, 2) AS monthly_premium
FROM prices JOIN medians USING (tool_id)
