SELECT subscription_id, total_seats, idle_seats,
       if(mostly_idle, 'UNDER_REVIEW', 'ACTIVE') AS status,
       CASE WHEN a.status = 'ACTIVE' THEN 'NEW' WHEN mostly_idle THEN 'KEPT' ELSE 'CLEARED' END
           AS outcome
FROM audited a
WHERE a.status = 'UNDER_REVIEW' OR (a.status = 'ACTIVE' AND mostly_idle)
