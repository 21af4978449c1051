WITH sound AS (
    SELECT *, json_extract_string(payload, 'email') AS email,
           json_extract_string(payload, 'tool_name') AS tool_name
    FROM well_formed_imports ANTI JOIN import_failures USING (row_id)
),
new_teams AS (
    SELECT *, row_id = min(row_id) OVER (PARTITION BY team_id)
              AND team_id NOT IN (SELECT team_id FROM teams) AS loaded
    FROM sound WHERE target_table = 'teams'
),
new_tools AS (
    SELECT *, row_id = min(row_id) OVER (PARTITION BY tool_id)
              AND row_id = min(row_id) OVER (PARTITION BY tool_name)
              AND tool_id NOT IN (SELECT tool_id FROM tools)
              AND tool_name NOT IN (SELECT tool_name FROM tools) AS loaded
    FROM sound WHERE target_table = 'tools'
),
team_ids AS (SELECT team_id FROM teams UNION SELECT team_id FROM new_teams WHERE loaded),
tool_ids AS (SELECT tool_id FROM tools UNION SELECT tool_id FROM new_tools WHERE loaded),
new_users AS (
    SELECT *, row_id = min(row_id) OVER (PARTITION BY user_id)
              AND row_id = min(row_id) OVER (PARTITION BY email)
              AND user_id NOT IN (SELECT user_id FROM users)
              AND email NOT IN (SELECT email FROM users) AS loaded
    FROM sound JOIN team_ids USING (team_id) WHERE target_table = 'users'
),
new_subscriptions AS (
    SELECT *, row_id = min(row_id) OVER (PARTITION BY subscription_id)
              AND row_id = min(row_id) OVER (PARTITION BY team_id, tool_id)
              AND subscription_id NOT IN (SELECT subscription_id FROM subscriptions)
              AND [team_id, tool_id] NOT IN (SELECT [team_id, tool_id] FROM subscriptions) AS loaded
    FROM sound JOIN team_ids USING (team_id) JOIN tool_ids USING (tool_id)
    WHERE target_table = 'subscriptions'
),
children AS (
    FROM sound
    WHERE user_id IN (SELECT user_id FROM users UNION SELECT user_id FROM new_users WHERE loaded)
      AND subscription_id IN (SELECT subscription_id FROM subscriptions
                              UNION SELECT subscription_id FROM new_subscriptions WHERE loaded)
),
with_parents AS (
    SELECT row_id, loaded FROM new_teams
    UNION ALL SELECT row_id, loaded FROM new_tools
    UNION ALL SELECT row_id, loaded FROM new_users
    UNION ALL SELECT row_id, loaded FROM new_subscriptions
    UNION ALL
    SELECT row_id, row_id = min(row_id) OVER (PARTITION BY seat_id)
                   AND row_id = min(row_id) OVER (PARTITION BY subscription_id, user_id)
                   AND seat_id NOT IN (SELECT seat_id FROM subscription_seats)
                   AND [subscription_id, user_id]
                       NOT IN (SELECT [subscription_id, user_id] FROM subscription_seats)
    FROM children WHERE target_table = 'subscription_seats'
    UNION ALL
    SELECT row_id, row_id = min(row_id) OVER (PARTITION BY event_id)
                   AND event_id NOT IN (SELECT event_id FROM usage_events)
    FROM children WHERE target_table = 'usage_events'
)
SELECT row_id, target_table,
       CASE WHEN row_id NOT IN (SELECT row_id FROM well_formed_imports) THEN 'MALFORMED'
            WHEN row_id NOT IN (SELECT row_id FROM sound) THEN 'BAD_COLUMN'
            WHEN loaded IS NULL THEN 'ORPHAN'
            WHEN loaded THEN 'LOADED'
            ELSE 'DUPLICATE' END AS outcome
FROM import_rows LEFT JOIN with_parents USING (row_id)
