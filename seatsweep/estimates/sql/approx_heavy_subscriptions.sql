SELECT subscription_id, count(*) AS estimated_events,
       (SELECT count(*) FROM usage_events) AS total_events
FROM usage_events
GROUP BY subscription_id
HAVING 1000 * count(*) >= (SELECT count(*) FROM usage_events)
