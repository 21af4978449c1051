SELECT subscription_a, subscription_b, count(b.user_id) AS seated_on_both,
       count(*) FILTER (NOT a.idle AND NOT b.idle) AS using_both,
       count(*) FILTER (NOT a.idle AND b.idle) AS using_only_a,
       count(*) FILTER (a.idle AND NOT b.idle) AS using_only_b,
       count(*) FILTER (a.idle AND b.idle) AS using_neither
FROM overlapping
LEFT JOIN seat_use a ON a.subscription_id = subscription_a
LEFT JOIN seat_use b ON b.subscription_id = subscription_b AND b.user_id = a.user_id
GROUP BY subscription_a, subscription_b
