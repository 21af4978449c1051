WITH active AS (FROM audited JOIN tools USING (tool_id) WHERE status = 'ACTIVE'),
rivals AS (
    SELECT team_id, category, count(*) AS subscription_count,
           sum(monthly_cost)::DECIMAL(20, 2) AS group_cost,
           first(subscription_id ORDER BY idle_seats - total_seats, monthly_cost, subscription_id)
               AS keep_subscription_id
    FROM active
    GROUP BY team_id, category
    HAVING count(*) > 1
),
movers AS (
    SELECT keep_subscription_id, count(DISTINCT seat_use.user_id) AS n
    FROM rivals JOIN active USING (team_id, category) JOIN seat_use USING (subscription_id)
    ANTI JOIN subscription_seats kept
        ON kept.subscription_id = keep_subscription_id AND kept.user_id = seat_use.user_id
    WHERE NOT idle
    GROUP BY ALL
)
SELECT rivals.*, (group_cost - monthly_cost)::DECIMAL(20, 2) AS monthly_saving,
       coalesce(n, 0) AS users_to_move
FROM rivals
JOIN subscriptions ON subscription_id = keep_subscription_id
LEFT JOIN movers USING (keep_subscription_id)
