WITH runs(run_no, as_of) AS (
    VALUES (1, DATE '2024-06-30'), (2, DATE '2024-06-30'), (3, DATE '2024-07-07')
),
first_flag AS (
    SELECT subscription_id, min(run_no) AS flagged_in
    FROM (
        SELECT subscription_id, run_no
        FROM seat_use, runs
        GROUP BY ALL
        HAVING count(*) FILTER (last_used_date >= as_of - 60) <= count(*) * 0.5
    )
    SEMI JOIN (FROM subscriptions WHERE status = 'ACTIVE') USING (subscription_id)
    GROUP BY ALL
),
before_run AS (
    SELECT * REPLACE (if(flagged_in < run_no, 'UNDER_REVIEW', status) AS status)
    FROM subscriptions JOIN tools USING (tool_id) LEFT JOIN first_flag USING (subscription_id), runs
),
pairs AS (
    SELECT run_no, count(*) AS n
    FROM before_run a JOIN before_run b USING (run_no, team_id, category, status)
    WHERE status = 'ACTIVE' AND a.subscription_id < b.subscription_id
    GROUP BY ALL
)
SELECT run_no, runs.as_of,
       coalesce(sum(monthly_cost) FILTER (status = 'UNDER_REVIEW'), 0)::DECIMAL(20, 2)
           AS flagged_monthly_spend,
       coalesce(max(n), 0) AS overlap_pairs,
       count(*) FILTER (flagged_in = run_no) AS newly_flagged,
       count(*) FILTER (flagged_in = run_no OR status = 'UNDER_REVIEW') AS under_review_after
FROM runs LEFT JOIN before_run USING (run_no) LEFT JOIN pairs USING (run_no)
GROUP BY ALL
