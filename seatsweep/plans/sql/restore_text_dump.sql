WITH all_rows AS (
    SELECT 'teams' AS target_table, COLUMNS(*)::VARCHAR FROM teams
    UNION ALL BY NAME SELECT 'users' AS target_table, COLUMNS(*)::VARCHAR FROM users
    UNION ALL BY NAME SELECT 'tools' AS target_table, COLUMNS(*)::VARCHAR FROM tools
    UNION ALL BY NAME SELECT 'subscriptions' AS target_table, COLUMNS(*)::VARCHAR FROM subscriptions
    UNION ALL BY NAME
    SELECT 'subscription_seats' AS target_table, COLUMNS(*)::VARCHAR FROM subscription_seats
    UNION ALL BY NAME SELECT 'usage_events' AS target_table, COLUMNS(*)::VARCHAR FROM usage_events
),
cells AS (
    SELECT *, true AS present
    FROM all_rows UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE target_table)))
)
SELECT target_table AS table_name, column_name, count(present) AS row_count,
       count(present) - count(text) AS null_count, count(DISTINCT text) AS distinct_count,
       if(kind = 'text', coalesce(sum(length(text)), 0), NULL)::BIGINT AS total_chars
FROM column_rules LEFT JOIN cells USING (target_table, column_name)
GROUP BY target_table, column_name, kind
