SELECT CASE WHEN grouping(category) = 0 THEN if(grouping(vendor) = 0, 'CATEGORY_VENDOR', 'CATEGORY')
            ELSE if(grouping(vendor) = 0, 'VENDOR', 'TOTAL') END AS grouped_by,
       category, vendor, count(*) AS subscription_count, count(DISTINCT team_id) AS team_count,
       sum(monthly_cost)::DECIMAL(20, 2) AS monthly_spend, sum(idle_seats)::BIGINT AS idle_seats,
       coalesce(sum(wasted_spend), 0)::DECIMAL(20, 2) AS wasted_spend
FROM audited JOIN tools USING (tool_id)
GROUP BY CUBE (category, vendor)
HAVING count(*) > 0
