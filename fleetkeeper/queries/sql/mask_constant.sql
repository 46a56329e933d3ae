SELECT * EXCLUDE (in_scope) REPLACE (
    if(in_scope, 'masked@example.com', cfus_email) AS cfus_email,
    if(in_scope, 'LOCKED', cfus_password) AS cfus_password)
FROM (
    SELECT *, EXISTS (
        FROM job_requests r
        JOIN accounts_partitions p ON p.region = r.dst_region AND p.account_name = r.account_name
        WHERE job_name IN ('transfer_v1', 'transfer_v2') AND impersonate_emails IN ('Y', 'y')
          AND p.region = u.region AND p.partition_id = u.cfus_cfac_id) AS in_scope
    FROM cfus_users u)
