WITH report AS (FROM audited JOIN tools USING (tool_id) WHERE idle_seats > 0)
SELECT row_number() OVER (ORDER BY wasted_spend DESC NULLS LAST, subscription_id) AS line_no,
       printf('[Sub #%-3d] %s team=%-2d cost=₹%-8s seats=%d idle=%d wasted=₹%s/mo',
              subscription_id, tool_name || repeat(' ', 16 - length(tool_name)), team_id,
              monthly_cost::VARCHAR, seats_purchased, idle_seats,
              coalesce(wasted_spend, 0)::VARCHAR) AS line
FROM report
UNION ALL
SELECT count(*) + 1,
       if(count(*) = 0, '(none found)',
          '--> Estimated total wasted spend: ₹' || coalesce(sum(wasted_spend), 0) || '/mo')
FROM report
