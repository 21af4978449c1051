SELECT team_id, team_name, (SELECT count(*) FROM users u WHERE u.team_id = t.team_id) AS members,
       count(subscription_id) AS subscription_count,
       coalesce(sum(monthly_cost), 0)::DECIMAL(20, 2) AS monthly_spend,
       coalesce(sum(monthly_cost) FILTER (status = 'UNDER_REVIEW'), 0)::DECIMAL(20, 2)
           AS flagged_spend,
       coalesce(sum(total_seats), 0)::BIGINT AS total_seats,
       coalesce(sum(idle_seats), 0)::BIGINT AS idle_seats,
       coalesce(sum(wasted_spend), 0)::DECIMAL(20, 2) AS wasted_spend,
       (SELECT count(*) FROM overlapping o WHERE o.team_id = t.team_id) AS overlap_pairs
FROM teams t LEFT JOIN audited USING (team_id)
GROUP BY t.team_id, team_name
