SELECT subscription_id, count(change_type) AS seats_removed,
       count(seat_id) - seats_removed AS seats_left,
       if(seats_removed > 0 AND seats_left = 0, 'UNDER_REVIEW', s.status) AS status
FROM subscriptions s
LEFT JOIN subscription_seats USING (subscription_id)
LEFT JOIN (
    SELECT DISTINCT subscription_id, user_id, change_type
    FROM seat_changes WHERE change_type = 'REMOVE'
) USING (subscription_id, user_id)
GROUP BY subscription_id, s.status
