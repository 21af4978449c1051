WITH all_rows AS (
    FROM import_rows
    UNION ALL BY NAME SELECT 'teams' AS target_table, * FROM teams
    UNION ALL BY NAME SELECT 'users' AS target_table, * FROM users
    UNION ALL BY NAME SELECT 'tools' AS target_table, * FROM tools
    UNION ALL BY NAME SELECT 'subscriptions' AS target_table, * FROM subscriptions
    UNION ALL BY NAME SELECT 'subscription_seats' AS target_table, * FROM subscription_seats
    UNION ALL BY NAME SELECT 'usage_events' AS target_table, * FROM usage_events
),
ids AS (
    SELECT target_table AS table_name,
           unnest(['team_id', 'user_id', 'tool_id', 'subscription_id']) AS column_name,
           unnest([team_id, user_id, tool_id, subscription_id]) AS id
    FROM all_rows
),
foreign_keys(table_name, column_name, parent) AS (
    VALUES ('users', 'team_id', 'teams'),
           ('subscriptions', 'team_id', 'teams'),
           ('subscriptions', 'tool_id', 'tools'),
           ('subscription_seats', 'subscription_id', 'subscriptions'),
           ('subscription_seats', 'user_id', 'users'),
           ('usage_events', 'subscription_id', 'subscriptions'),
           ('usage_events', 'user_id', 'users')
)
SELECT child.table_name, child.column_name, child.id AS missing_id, count(*) AS n_rows
FROM ids child
JOIN foreign_keys USING (table_name, column_name)
ANTI JOIN ids p ON p.table_name = parent AND p.column_name = child.column_name AND p.id = child.id
WHERE child.id IS NOT NULL
GROUP BY ALL
