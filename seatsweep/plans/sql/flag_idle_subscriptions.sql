SELECT subscription_id, monthly_cost, if(changed, 'UNDER_REVIEW', status) AS status, changed
FROM (SELECT *, status = 'ACTIVE' AND mostly_idle AS changed FROM audited)
