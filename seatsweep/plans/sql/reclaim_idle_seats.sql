SELECT seat_id, subscription_id, user_id, seat_use.last_used_date,
       total_seats - idle_seats AS seats_left,
       if(seats_left = 0, 'UNDER_REVIEW', 'ACTIVE') AS status
FROM seat_use JOIN audited a USING (subscription_id)
WHERE idle AND a.status = 'ACTIVE'
