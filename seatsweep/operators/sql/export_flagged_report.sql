WITH flagged AS (FROM subscriptions JOIN tools USING (tool_id) WHERE status = 'UNDER_REVIEW')
SELECT 1::BIGINT AS line_no,
       'Total monthly SaaS spend:   ₹' || coalesce(sum(monthly_cost), 0) AS line
FROM subscriptions
UNION ALL
SELECT 2, 'Already flagged for review: ₹' || coalesce(sum(monthly_cost), 0) FROM flagged
UNION ALL
SELECT 2 + row_number() OVER (ORDER BY monthly_cost DESC, subscription_id),
       printf('[Sub #%-3d] %s team=%-2d cost=₹%s', subscription_id,
              tool_name || repeat(' ', 16 - length(tool_name)), team_id, monthly_cost::VARCHAR)
FROM flagged
UNION ALL
SELECT 3, '(none)' WHERE NOT EXISTS (FROM flagged)
