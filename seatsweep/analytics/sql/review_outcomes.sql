WITH decisions AS (
    SELECT team_id, tool_id, changed_at,
           CASE status WHEN 'CANCELLED' THEN 'CANCELLED' WHEN 'ACTIVE' THEN 'KEPT' END AS decision
    FROM subscription_changes
    WHERE status IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY team_id, tool_id ORDER BY changed_at DESC, change_id DESC) = 1
),
prices AS (
    SELECT team_id, tool_id, last(monthly_cost ORDER BY changed_at, change_id) AS new_cost
    FROM subscription_changes
    WHERE monthly_cost IS NOT NULL
    GROUP BY ALL
)
SELECT subscription_id, coalesce(decision, 'OPEN') AS outcome,
       if(decision IS NULL, NULL, changed_at) AS decided_at,
       monthly_cost AS cost_before,
       if(outcome = 'CANCELLED', 0, coalesce(new_cost, monthly_cost))::DECIMAL(10, 2) AS cost_after,
       (cost_before - cost_after)::DECIMAL(20, 2) AS monthly_saving,
       if(outcome = 'CANCELLED', total_seats - idle_seats, 0) AS used_seats_lost
FROM audited
LEFT JOIN decisions USING (team_id, tool_id)
LEFT JOIN prices USING (team_id, tool_id)
WHERE status = 'UNDER_REVIEW' OR (status = 'ACTIVE' AND mostly_idle)
