WITH edits AS (
    SELECT team_id, tool_id,
           any_value(plan_name ORDER BY changed_at DESC, change_id DESC) AS plan_name,
           any_value(monthly_cost ORDER BY changed_at DESC, change_id DESC) AS monthly_cost,
           any_value(seats_purchased ORDER BY changed_at DESC, change_id DESC) AS seats_purchased,
           any_value(status ORDER BY changed_at DESC, change_id DESC) AS status,
           make_timestamp(epoch_us(min(changed_at)))::DATE AS start_date
    FROM subscription_changes SEMI JOIN teams USING (team_id) SEMI JOIN tools USING (tool_id)
    WHERE coalesce(length(plan_name), 0) <= 100 AND coalesce(length(status), 0) <= 20
    GROUP BY team_id, tool_id
)
SELECT subscription_id, team_id, tool_id,
       coalesce(e.plan_name, s.plan_name) AS plan_name,
       coalesce(e.monthly_cost, s.monthly_cost) AS monthly_cost,
       coalesce(e.seats_purchased, s.seats_purchased) AS seats_purchased,
       s.start_date, coalesce(e.status, s.status) AS status,
       if(coalesce(e.plan_name, s.plan_name) IS DISTINCT FROM s.plan_name
              OR e.monthly_cost <> s.monthly_cost OR e.seats_purchased <> s.seats_purchased
              OR e.status <> s.status,
          'UPDATED', 'UNCHANGED') AS outcome
FROM subscriptions s LEFT JOIN edits e USING (team_id, tool_id)
UNION ALL
SELECT (SELECT coalesce(max(subscription_id), 0) FROM subscriptions)
           + row_number() OVER (ORDER BY team_id, tool_id),
       team_id, tool_id, plan_name, monthly_cost, coalesce(seats_purchased, 1), start_date,
       coalesce(status, 'ACTIVE'), 'INSERTED'
FROM edits ANTI JOIN subscriptions USING (team_id, tool_id)
WHERE monthly_cost IS NOT NULL
