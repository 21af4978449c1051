FROM (
    SELECT subscription_id,
           unnest([
               if(monthly_cost < 0, 'NEGATIVE_COST', NULL),
               if(seats_purchased <= 0, 'NOTHING_PURCHASED', NULL),
               if(idle_seats > greatest(seats_purchased, 0), 'IDLE_ABOVE_PURCHASED', NULL),
               if(status = 'ACTIVE' AND total_seats = 0, 'ACTIVE_WITHOUT_SEATS', NULL),
               if(status NOT IN ('ACTIVE', 'UNDER_REVIEW', 'CANCELLED'), 'UNKNOWN_STATUS', NULL),
               if(status = 'CANCELLED' AND latest >= DATE '2024-05-01', 'CANCELLED_IN_USE', NULL)
           ]) AS finding,
           team_id, monthly_cost
    FROM audited
    LEFT JOIN (SELECT subscription_id, max(event_date) AS latest FROM usage_events GROUP BY ALL)
        USING (subscription_id)
)
WHERE finding IS NOT NULL
