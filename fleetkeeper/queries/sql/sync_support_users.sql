WITH asked AS (FROM job_requests WHERE job_name = 'support_users' AND region IN ('US', 'EU', 'TS')),
named AS (
    SELECT request_id, region,
           trim(unnest(split(new_users, ',')), ' ') AS cfus_login, true AS active
    FROM asked
    UNION ALL
    SELECT request_id, region, trim(unnest(split(inactivate_users, ',')), ' '), false FROM asked),
decided AS (
    FROM named WHERE cfus_login <> ''
    QUALIFY row_number() OVER (
        PARTITION BY region, cfus_login ORDER BY request_id DESC, active) = 1),
staff AS (FROM cfus_users WHERE cfus_support AND cfus_login IS NOT NULL)
SELECT region, cfus_login, count(*) AS user_rows,
       count(*) FILTER (coalesce(active, cfus_active)) AS active_rows,
       count(cfus_id) = 0 AS added
FROM staff FULL JOIN decided USING (region, cfus_login)
WHERE cfus_id IS NOT NULL OR active
GROUP BY region, cfus_login
