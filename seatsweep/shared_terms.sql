-- Terms that every statement in the sql folders may use: as of 2024-06-30, with 60 idle days.
-- DuckDB divides decimals as doubles, so money is divided in whole cents.
WITH seat_use AS (
    SELECT s.*, max(e.event_date) AS last_used_date,
           coalesce(max(e.event_date) < DATE '2024-05-01', true) AS idle
    FROM subscription_seats s
    LEFT JOIN usage_events e USING (subscription_id, user_id)
    GROUP BY ALL
),
priced AS (
    SELECT *, (abs(monthly_cost) * 100)::HUGEINT AS cents,
           nullif(abs(seats_purchased::HUGEINT), 0) AS divisor,
           sign(monthly_cost) * sign(seats_purchased) * 0.01 AS signed_cent
    FROM subscriptions
),
audited AS (
    SELECT *,
           ((2 * cents * idle_seats + divisor) // (2 * divisor) * signed_cent)::DECIMAL(20, 2)
               AS wasted_spend,
           total_seats > 0 AND idle_seats >= total_seats * 0.5 AS mostly_idle
    FROM (
        SELECT p.*, count(seat_id) AS total_seats, count(*) FILTER (idle) AS idle_seats,
               max(last_used_date) AS last_used_date
        FROM priced p
        LEFT JOIN seat_use USING (subscription_id)
        GROUP BY ALL
    )
),
active_tools AS (FROM subscriptions JOIN tools USING (tool_id) WHERE status = 'ACTIVE'),
overlapping AS (
    SELECT team_id, category, a.tool_name AS tool_a, b.tool_name AS tool_b,
           a.subscription_id AS subscription_a, b.subscription_id AS subscription_b,
           (a.monthly_cost + b.monthly_cost)::DECIMAL(20, 2) AS combined_monthly_cost
    FROM active_tools a JOIN active_tools b USING (team_id, category)
    WHERE a.subscription_id < b.subscription_id
),
dated_feed AS (
    SELECT * REPLACE (
               CASE WHEN strftime(try_cast(event_date AS DATE), '%Y-%m-%d') = event_date
                     AND length(event_date) = 10 AND event_date >= '0001'
                    THEN try_cast(event_date AS DATE) END AS event_date,
               coalesce(event_type, 'LOGIN') AS event_type),
           make_timestamp(epoch_us(received_at))::DATE AS received_day
    FROM usage_feed
),
judged_feed AS (
    SELECT *, coalesce(subscription_id IN (SELECT subscription_id FROM subscriptions)
                       AND user_id IN (SELECT user_id FROM users)
                       AND event_date IS NOT NULL AND length(event_type) <= 20, false) AS valid
    FROM dated_feed
),
valid_seat_changes AS (
    SELECT *, row_number() OVER (ORDER BY changed_at, change_id) AS step
    FROM (SELECT DISTINCT * FROM seat_changes)
    WHERE change_type IN ('ASSIGN', 'REMOVE')
      AND subscription_id IN (SELECT subscription_id FROM subscriptions)
      AND user_id IN (SELECT user_id FROM users)
),
column_rules(target_table, column_name, kind, max_length, required, default_text) AS (
    VALUES ('teams', 'team_id', 'id', NULL, true, NULL),
           ('teams', 'team_name', 'text', 100, true, NULL),
           ('teams', 'created_at', 'time', NULL, false, '2024-06-30 00:00:00'),
           ('users', 'user_id', 'id', NULL, true, NULL),
           ('users', 'team_id', 'id', NULL, true, NULL),
           ('users', 'full_name', 'text', 150, true, NULL),
           ('users', 'email', 'text', 150, true, NULL),
           ('users', 'created_at', 'time', NULL, false, '2024-06-30 00:00:00'),
           ('tools', 'tool_id', 'id', NULL, true, NULL),
           ('tools', 'tool_name', 'text', 150, true, NULL),
           ('tools', 'vendor', 'text', 150, false, NULL),
           ('tools', 'category', 'text', 80, true, NULL),
           ('subscriptions', 'subscription_id', 'id', NULL, true, NULL),
           ('subscriptions', 'team_id', 'id', NULL, true, NULL),
           ('subscriptions', 'tool_id', 'id', NULL, true, NULL),
           ('subscriptions', 'plan_name', 'text', 100, false, NULL),
           ('subscriptions', 'monthly_cost', 'money', NULL, true, NULL),
           ('subscriptions', 'seats_purchased', 'int', NULL, true, '1'),
           ('subscriptions', 'start_date', 'date', NULL, true, NULL),
           ('subscriptions', 'status', 'text', 20, true, 'ACTIVE'),
           ('subscription_seats', 'seat_id', 'id', NULL, true, NULL),
           ('subscription_seats', 'subscription_id', 'id', NULL, true, NULL),
           ('subscription_seats', 'user_id', 'id', NULL, true, NULL),
           ('subscription_seats', 'assigned_at', 'date', NULL, true, NULL),
           ('usage_events', 'event_id', 'id', NULL, true, NULL),
           ('usage_events', 'subscription_id', 'id', NULL, true, NULL),
           ('usage_events', 'user_id', 'id', NULL, true, NULL),
           ('usage_events', 'event_date', 'date', NULL, true, NULL),
           ('usage_events', 'event_type', 'text', 20, true, 'LOGIN')
),
well_formed_imports AS (
    SELECT * REPLACE (try_cast(payload AS JSON) AS payload)
    FROM import_rows
    WHERE target_table IN (SELECT target_table FROM column_rules)
      AND json_type(try_cast(payload AS JSON)) = 'OBJECT'
),
import_values AS (
    SELECT row_id, column_rules.*,
           NOT list_contains(json_keys(payload), column_name) AS omitted,
           CASE column_name
               WHEN 'team_id' THEN team_id::VARCHAR
               WHEN 'user_id' THEN user_id::VARCHAR
               WHEN 'tool_id' THEN tool_id::VARCHAR
               WHEN 'subscription_id' THEN subscription_id::VARCHAR
               WHEN 'seat_id' THEN seat_id::VARCHAR
               WHEN 'event_id' THEN event_id::VARCHAR
               ELSE if(omitted, default_text, json_extract_string(payload, column_name))
           END AS text
    FROM well_formed_imports
    JOIN column_rules USING (target_table)
),
import_failures AS (
    SELECT row_id, target_table, column_name,
           CASE WHEN text IS NULL THEN if(required, 'MISSING', NULL)
                WHEN length(text) > max_length THEN 'TOO_LONG'
                WHEN (CASE kind
                    WHEN 'date' THEN length(text) = 10 AND text >= '0001'
                        AND strftime(try_cast(text AS DATE), '%Y-%m-%d') = text
                    WHEN 'time' THEN length(text) = 19 AND text >= '0001'
                        AND strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text
                    WHEN 'int' THEN regexp_full_match(text, '-?[0-9]+')
                        AND try_cast(text AS INTEGER) IS NOT NULL
                    WHEN 'money' THEN regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')
                        AND abs(try_cast(regexp_extract(text, '[0-9]+(\.[0-9]{1,3})?')
                                         AS DECIMAL(38, 3))) < 99999999.995
                    ELSE true END) IS NOT TRUE THEN 'BAD_VALUE'
           END AS rule
    FROM import_values
    WHERE rule IS NOT NULL
)
