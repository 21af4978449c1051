SELECT ping_id, min(received_at) AS first_received_at,
       (SELECT coalesce(max(event_id), 0) FROM usage_events)
           + row_number() OVER (ORDER BY min(received_at), ping_id) AS event_id
FROM usage_feed
GROUP BY ping_id
