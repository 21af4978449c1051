SELECT subscription_id, total_seats, idle_seats, count(*) AS new_idle_seats, team_id, monthly_cost
FROM audited JOIN seat_use USING (subscription_id)
WHERE status = 'ACTIVE' AND mostly_idle AND idle AND assigned_at > DATE '2024-05-01'
GROUP BY ALL
HAVING count(*) = total_seats OR idle_seats - count(*) < (total_seats - count(*)) * 0.5
