WITH log AS (
    SELECT subscription_id, c.*, make_timestamp(epoch_us(changed_at))::DATE AS changed_on
    FROM subscription_changes c JOIN subscriptions USING (team_id, tool_id)
),
day_ends AS (
    SELECT change_day,
           coalesce(any_value(log.monthly_cost ORDER BY changed_at DESC, change_id DESC),
                    s.monthly_cost) AS cost,
           coalesce(any_value(log.status ORDER BY changed_at DESC, change_id DESC), s.status)
               AS status
    FROM (FROM subscriptions, (SELECT DISTINCT changed_on AS change_day FROM log)) s
    LEFT JOIN log ON log.subscription_id = s.subscription_id AND changed_on <= change_day
    GROUP BY change_day, s.subscription_id, s.monthly_cost, s.status
)
SELECT change_day, sum(cost)::DECIMAL(20, 2) AS total_monthly_spend,
       sum(if(status = 'UNDER_REVIEW', cost, 0))::DECIMAL(20, 2) AS flagged_monthly_spend,
       sum(if(status = 'CANCELLED', cost, 0))::DECIMAL(20, 2) AS cancelled_monthly_spend
FROM day_ends
GROUP BY change_day
