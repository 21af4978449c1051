WITH all_rows AS (
    SELECT *, json_extract_string(payload, 'email') AS email,
           json_extract_string(payload, 'tool_name') AS tool_name
    FROM well_formed_imports
    UNION ALL BY NAME SELECT 'teams' AS target_table, * FROM teams
    UNION ALL BY NAME SELECT 'users' AS target_table, * FROM users
    UNION ALL BY NAME SELECT 'tools' AS target_table, * FROM tools
    UNION ALL BY NAME SELECT 'subscriptions' AS target_table, * FROM subscriptions
    UNION ALL BY NAME SELECT 'subscription_seats' AS target_table, * FROM subscription_seats
    UNION ALL BY NAME SELECT 'usage_events' AS target_table, * FROM usage_events
),
keys(table_name, key_name, key_value) AS (
    SELECT target_table, 'team_id', team_id::VARCHAR FROM all_rows WHERE target_table = 'teams'
    UNION ALL
    SELECT target_table, unnest(['user_id', 'email']), unnest([user_id::VARCHAR, email])
    FROM all_rows WHERE target_table = 'users'
    UNION ALL
    SELECT target_table, unnest(['tool_id', 'tool_name']), unnest([tool_id::VARCHAR, tool_name])
    FROM all_rows WHERE target_table = 'tools'
    UNION ALL
    SELECT target_table, unnest(['subscription_id', 'team_id,tool_id']),
           unnest([subscription_id::VARCHAR, team_id || ',' || tool_id])
    FROM all_rows WHERE target_table = 'subscriptions'
    UNION ALL
    SELECT target_table, unnest(['seat_id', 'subscription_id,user_id']),
           unnest([seat_id::VARCHAR, subscription_id || ',' || user_id])
    FROM all_rows WHERE target_table = 'subscription_seats'
    UNION ALL
    SELECT target_table, 'event_id', event_id::VARCHAR
    FROM all_rows WHERE target_table = 'usage_events'
)
SELECT *, count(*) AS n_rows FROM keys WHERE key_value IS NOT NULL GROUP BY ALL HAVING n_rows > 1
