WITH members AS (
    SELECT team_name,
           (SELECT coalesce(max(team_id), 0) FROM teams)
               + dense_rank() OVER (ORDER BY team_name) AS team_id,
           lower(replace(team_name, ' ', '') || '_user' || member_no || '@company.example') AS email
    FROM (SELECT DISTINCT * FROM team_roster)
    WHERE length(team_name) <= 100 AND member_no IS NOT NULL
),
sizes AS (
    SELECT team_id, team_name, count(*) AS accepted
    FROM (FROM members QUALIFY team_id = min(team_id) OVER (PARTITION BY email))
    ANTI JOIN users USING (email)
    GROUP BY ALL
),
prices AS (
    SELECT team_name, tool_name, first(seat_price ORDER BY pick_id NULLS LAST) AS seat_price
    FROM (
        FROM tool_picks WHERE seat_price IS NOT NULL
        UNION ALL BY NAME
        SELECT team_name, 'Ombrivex Chat' AS tool_name, 300.00 AS seat_price FROM sizes
    )
    GROUP BY team_name, tool_name
)
SELECT team_id, team_name, tool_id, accepted::INTEGER AS seats_purchased,
       try_cast(seat_price * accepted AS DECIMAL(10, 2)) AS monthly_cost, accepted AS seats_stored,
       DATE '2023-12-30' AS start_date, 'ACTIVE' AS status
FROM sizes JOIN prices USING (team_name) JOIN tools USING (tool_name)
WHERE monthly_cost IS NOT NULL
