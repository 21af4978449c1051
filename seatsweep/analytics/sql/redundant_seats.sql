SELECT user_id, tool_id, subscription_id, NOT idle AS in_use,
       coalesce((2 * cents + divisor) // (2 * divisor) * signed_cent, 0)::DECIMAL(20, 2)
           AS monthly_saving,
       first_value(subscription_id) OVER (
           PARTITION BY user_id, tool_id ORDER BY idle, monthly_saving, subscription_id
       ) AS kept_subscription_id
FROM seat_use JOIN priced USING (subscription_id)
WHERE status <> 'CANCELLED'
QUALIFY subscription_id <> kept_subscription_id
