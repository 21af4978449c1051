SELECT coalesce(sum(monthly_cost), 0)::DECIMAL(20, 2) AS total_monthly_spend,
       coalesce(sum(monthly_cost) FILTER (status = 'UNDER_REVIEW'), 0)::DECIMAL(20, 2)
           AS flagged_monthly_spend,
       count(*) FILTER (idle_seats > 0) AS idle_subscriptions,
       coalesce(sum(wasted_spend), 0)::DECIMAL(20, 2) AS total_wasted_spend,
       (SELECT count(*) FROM overlapping) AS overlap_pairs,
       count(*) FILTER (status = 'ACTIVE' AND mostly_idle) AS newly_flagged,
       count(*) FILTER (status = 'UNDER_REVIEW') + newly_flagged AS under_review_after
FROM audited
