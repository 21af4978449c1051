SELECT team_id, tool_id, false AS added FROM subscriptions
UNION
SELECT team_id, tool_id, true
FROM (FROM teams JOIN tools ON tool_name = 'Ombrivex Chat')
ANTI JOIN subscriptions USING (team_id, tool_id)
