WITH active AS (
    SELECT *, lower(strip_accents(category)) AS loose_category
    FROM subscriptions JOIN tools USING (tool_id)
    WHERE lower(strip_accents(status)) = 'active'
)
SELECT team_id, a.tool_name AS tool_a, b.tool_name AS tool_b,
       a.category AS category_a, b.category AS category_b,
       (a.monthly_cost + b.monthly_cost)::DECIMAL(20, 2) AS combined_monthly_cost
FROM active a JOIN active b USING (team_id, loose_category)
WHERE a.subscription_id < b.subscription_id
