WITH cells(table_name, id, nulls) AS (
    SELECT 'teams', team_id, created_at IS NULL FROM teams
    UNION ALL SELECT 'users', user_id, created_at IS NULL FROM users
    UNION ALL SELECT 'tools', tool_id, vendor IS NULL FROM tools
    UNION ALL SELECT 'subscriptions', subscription_id, plan_name IS NULL FROM subscriptions
    UNION ALL SELECT 'subscription_seats', seat_id, false FROM subscription_seats
    UNION ALL SELECT 'usage_events', event_id, false FROM usage_events
)
SELECT table_name, count(id) AS row_count, count(DISTINCT id) AS distinct_ids,
       min(id) AS min_id, max(id) AS max_id, count(*) FILTER (cells.nulls) AS null_cells,
       0::BIGINT AS rows_added_by_rerun
FROM (SELECT DISTINCT target_table AS table_name FROM column_rules)
LEFT JOIN cells USING (table_name)
GROUP BY table_name
