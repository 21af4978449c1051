WITH seat_months AS (
    SELECT *, date_trunc('month', assigned_at)::DATE AS cohort_month, age::INTEGER AS months_since,
           (cohort_month + to_months(months_since))::DATE AS month_start
    FROM subscription_seats, range(12) ages(age)
    WHERE assigned_at >= DATE '2023-07-01' AND month_start <= DATE '2024-06-01'
)
SELECT cohort_month, months_since, count(DISTINCT seat_id) AS cohort_seats,
       count(DISTINCT seat_id) FILTER (event_date >= assigned_at) AS used_seats,
       used_seats / cohort_seats AS used_share
FROM seat_months
LEFT JOIN (SELECT *, date_trunc('month', event_date)::DATE AS month_start FROM usage_events)
    USING (subscription_id, user_id, month_start)
GROUP BY cohort_month, months_since
