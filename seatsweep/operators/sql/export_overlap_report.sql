SELECT row_number() OVER (ORDER BY combined_monthly_cost DESC, team_id, tool_a, tool_b) AS line_no,
       printf('[Team %-2d] %s %s <-> %s combined=₹%s/mo',
              team_id, category || repeat(' ', 20 - length(category)), tool_a, tool_b,
              combined_monthly_cost::VARCHAR) AS line
FROM overlapping
UNION ALL
SELECT 1, '(none found)' WHERE NOT EXISTS (FROM overlapping)
