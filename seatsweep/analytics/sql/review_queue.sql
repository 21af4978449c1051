SELECT subscription_id, team_name, tool_name, status = 'ACTIVE' AS newly_flagged,
       total_seats, idle_seats, last_used_date, wasted_spend,
       (SELECT count(*) FROM audited other JOIN tools other_tool USING (tool_id)
        WHERE other.team_id = a.team_id AND other_tool.category = t.category
          AND other.status = 'ACTIVE' AND NOT other.mostly_idle) AS active_alternatives
FROM audited a JOIN tools t USING (tool_id) JOIN teams USING (team_id)
WHERE status = 'UNDER_REVIEW' OR (status = 'ACTIVE' AND mostly_idle)
