SELECT subscription_id, wasted_spend, row_number() OVER worst_first AS waste_rank,
       (sum(wasted_spend) OVER worst_first)::DECIMAL(20, 2) AS running_waste,
       running_waste::DOUBLE / (sum(wasted_spend) OVER ())::DOUBLE AS running_share
FROM audited
WHERE wasted_spend > 0
WINDOW worst_first AS (ORDER BY wasted_spend DESC, subscription_id)
