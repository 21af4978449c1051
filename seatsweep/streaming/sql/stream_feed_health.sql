WITH judged AS (
    SELECT floor(epoch_us(received_at) / 3600000000)::BIGINT AS hour_no,
           subscription_id IS NULL OR user_id IS NULL OR event_date IS NULL AS broken,
           received_day - event_date AS delay
    FROM dated_feed
)
SELECT to_timestamp(hour_no * 3600) AS hour_start, count(*) AS row_count,
       count(*) FILTER (broken) AS broken_rows,
       count(*) FILTER (NOT broken AND delay > 7) AS late_rows,
       count(*) FILTER (NOT broken AND delay < 0) AS future_rows,
       coalesce(hour_no - lag(hour_no) OVER (ORDER BY hour_no) - 1, 0) AS silent_hours_before
FROM judged
GROUP BY hour_no
