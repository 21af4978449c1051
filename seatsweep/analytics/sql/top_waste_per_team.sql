SELECT team_id,
       (row_number() OVER (PARTITION BY team_id ORDER BY wasted_spend DESC, subscription_id))
           ::INTEGER AS waste_rank,
       subscription_id, tool_name, wasted_spend
FROM audited JOIN tools USING (tool_id)
WHERE wasted_spend > 0
QUALIFY waste_rank <= 3
