WITH points AS (
    SELECT *, ln(seats_purchased) AS x, ln(monthly_cost) AS y
    FROM subscriptions
    WHERE monthly_cost > 0 AND seats_purchased > 0
),
curves AS (
    SELECT tool_id, count(*) AS fitted_on, avg(x) AS mean_x, avg(y) AS mean_y,
           if(count(DISTINCT seats_purchased) > 1, covar_pop(x, y) / var_pop(x), 0) AS b
    FROM points
    GROUP BY tool_id
)
SELECT subscription_id, tool_id, fitted_on, exp(mean_y + b * (x - mean_x)) AS expected_cost,
       monthly_cost / expected_cost AS cost_ratio
FROM points JOIN curves USING (tool_id)
