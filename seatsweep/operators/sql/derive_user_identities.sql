SELECT *, count(*) OVER (PARTITION BY email) > 1 AS email_shared
FROM (
    SELECT DISTINCT team_name, member_no,
           replace(team_name, ' ', '') || '_user' || member_no AS full_name,
           lower(full_name) || '@company.example' AS email
    FROM team_roster
    WHERE team_name IS NOT NULL AND member_no IS NOT NULL
)
