-- The registry rows that any transfer request names as its source.
SELECT p.*
FROM accounts_partitions p
WHERE EXISTS (
    FROM job_requests r
    WHERE r.job_name IN ('transfer_v1', 'transfer_v2')
      AND r.region = p.region AND r.account_name = p.account_name)
