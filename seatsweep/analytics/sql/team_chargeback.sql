WITH held AS (
    SELECT subscription_id, coalesce(u.team_id, p.team_id) AS charged_team_id,
           p.team_id AS paying_team_id, monthly_cost, cents,
           count(seat_id) AS seats, count(*) AS weight
    FROM priced p
    LEFT JOIN subscription_seats USING (subscription_id) LEFT JOIN users u USING (user_id)
    GROUP BY ALL
),
shares AS (
    SELECT *, cents * weight // sum(weight) OVER bill AS whole,
           cents * weight % sum(weight) OVER bill AS remainder
    FROM held
    WINDOW bill AS (PARTITION BY subscription_id)
)
SELECT subscription_id, charged_team_id, paying_team_id, seats,
       (sign(monthly_cost) * 0.01 * (whole + (
           row_number() OVER (PARTITION BY subscription_id ORDER BY remainder DESC, charged_team_id)
           <= cents - sum(whole) OVER (PARTITION BY subscription_id)
       )::INTEGER))::DECIMAL(20, 2) AS charge
FROM shares
