SELECT subscription_id, team_id, tool_name, monthly_cost, seats_purchased,
       0::BIGINT AS idle_seat_count, 0::DECIMAL(20, 2) AS estimated_wasted_spend
FROM subscriptions JOIN tools USING (tool_id)
WHERE status = 'UNDER_REVIEW'
