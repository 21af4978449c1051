WITH held AS (
    SELECT team_id, tool_id, count(*) OVER (PARTITION BY team_id) AS stack_size
    FROM subscriptions
    WHERE status = 'ACTIVE'
    QUALIFY stack_size >= 5
)
SELECT a.team_id AS team_a, b.team_id AS team_b, count(*) AS shared_tools,
       count(*) / (a.stack_size + b.stack_size - count(*)) AS similarity
FROM held a JOIN held b ON a.tool_id = b.tool_id AND a.team_id < b.team_id
GROUP BY a.team_id, b.team_id, a.stack_size, b.stack_size
HAVING 5 * count(*) >= 3 * (a.stack_size + b.stack_size - count(*))
