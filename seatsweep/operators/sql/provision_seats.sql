SELECT subscription_id, user_id, DATE '2023-12-30' AS assigned_at,
       members::INTEGER AS seats_purchased,
       ((2 * cents * members + divisor) // (2 * divisor) * signed_cent)::DECIMAL(20, 2)
           AS monthly_cost
FROM priced
JOIN (SELECT *, count(*) OVER (PARTITION BY team_id) AS members FROM users) USING (team_id)
