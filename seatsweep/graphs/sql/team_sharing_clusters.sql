WITH RECURSIVE lending AS (
    SELECT s.team_id AS payer, u.team_id AS holder
    FROM subscriptions s
    JOIN subscription_seats USING (subscription_id) JOIN users u USING (user_id)
    QUALIFY count(DISTINCT u.team_id) OVER (PARTITION BY subscription_id)
        <= (SELECT count(*) FROM teams) * 0.5
),
links(here, there) AS (SELECT payer, holder FROM lending UNION SELECT holder, payer FROM lending),
reached(team_id, origin) AS (
    SELECT team_id, team_id FROM teams
    UNION
    SELECT there, origin FROM reached JOIN links ON here = team_id WHERE origin < there
),
members AS (SELECT team_id, min(origin) AS cluster_id FROM reached GROUP BY team_id)
SELECT team_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_teams,
       coalesce(sum(sum(monthly_cost)) OVER (PARTITION BY cluster_id), 0)::DECIMAL(20, 2)
           AS cluster_spend
FROM members LEFT JOIN subscriptions USING (team_id)
GROUP BY team_id, cluster_id
