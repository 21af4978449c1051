WITH last_removal AS (
    SELECT subscription_id, user_id, max(step) AS removed_in
    FROM valid_seat_changes WHERE change_type = 'REMOVE'
    GROUP BY ALL
),
kept AS (FROM subscription_seats ANTI JOIN last_removal USING (subscription_id, user_id))
SELECT subscription_id, user_id, assigned_at, false AS is_new FROM kept
UNION ALL
SELECT subscription_id, user_id, make_timestamp(epoch_us(min(changed_at)))::DATE, true
FROM valid_seat_changes
LEFT JOIN last_removal USING (subscription_id, user_id)
ANTI JOIN kept USING (subscription_id, user_id)
WHERE step > coalesce(removed_in, 0)
GROUP BY subscription_id, user_id
