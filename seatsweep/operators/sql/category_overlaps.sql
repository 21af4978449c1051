SELECT team_id, category, tool_a, tool_b, combined_monthly_cost FROM overlapping
