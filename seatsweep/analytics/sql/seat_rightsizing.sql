SELECT subscription_id, seats_purchased, total_seats AS assigned_seats,
       total_seats - idle_seats AS used_seats,
       greatest(seats_purchased - total_seats, 0) AS unassigned_seats,
       greatest(total_seats - seats_purchased, 0) AS overassigned_seats,
       greatest(seats_purchased - used_seats, 0) AS surplus_seats,
       ((2 * cents * surplus_seats + divisor) // (2 * divisor) * signed_cent)::DECIMAL(20, 2)
           AS monthly_saving
FROM audited
WHERE status <> 'CANCELLED' AND seats_purchased > 0
