WITH RECURSIVE toolkits AS (
    SELECT category, user_id, list(DISTINCT tool_id) AS toolkit
    FROM usage_events JOIN subscriptions USING (subscription_id) JOIN tools USING (tool_id)
    WHERE event_date >= DATE '2024-05-01'
    GROUP BY ALL
),
picks(category, picked, new_users, covered_users, category_users) AS (
    SELECT category, []::BIGINT[], 0::BIGINT, 0::BIGINT, count(*) FROM toolkits GROUP BY category
    UNION ALL
    SELECT category, list_append(picked, tool_id),
           count(*), covered_users + count(*), category_users
    FROM (
        SELECT picks.*, unnest(toolkit) AS tool_id
        FROM picks JOIN toolkits USING (category)
        WHERE covered_users < 0.8 * category_users AND NOT list_has_any(toolkit, picked)
    )
    GROUP BY category, picked, tool_id, covered_users, category_users
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, tool_id) = 1
)
SELECT category, len(picked)::INTEGER AS pick_no, picked[-1] AS tool_id,
       new_users, covered_users, category_users
FROM picks
WHERE len(picked) > 0
