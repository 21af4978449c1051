WITH log AS (
    SELECT subscription_id, monthly_cost, seats_purchased, status FROM subscriptions
    UNION BY NAME
    SELECT subscription_id, c.*
    FROM subscription_changes c JOIN subscriptions USING (team_id, tool_id)
),
states AS (
    SELECT subscription_id, changed_at, change_id,
           last_value(monthly_cost IGNORE NULLS) OVER so_far AS monthly_cost,
           last_value(seats_purchased IGNORE NULLS) OVER so_far AS seats_purchased,
           last_value(status IGNORE NULLS) OVER so_far AS status
    FROM log
    WINDOW so_far AS (PARTITION BY subscription_id ORDER BY changed_at NULLS FIRST, change_id)
),
versions AS (
    FROM states
    WINDOW so_far AS (PARTITION BY subscription_id ORDER BY changed_at NULLS FIRST, change_id)
    QUALIFY (monthly_cost, seats_purchased, status)
        IS DISTINCT FROM lag((monthly_cost, seats_purchased, status)) OVER so_far
)
SELECT subscription_id, (row_number() OVER in_turn)::INTEGER AS version_no,
       monthly_cost, seats_purchased, status,
       changed_at AS valid_from, lead(changed_at) OVER in_turn AS valid_to
FROM versions
WINDOW in_turn AS (PARTITION BY subscription_id ORDER BY changed_at NULLS FIRST, change_id)
