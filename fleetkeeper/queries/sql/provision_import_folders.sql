WITH screened AS (
    SELECT DISTINCT request_id, r.region, folder, partition_id, CASE
        WHEN coalesce(folder, '') = '' THEN 'no_folder'
        WHEN coalesce(r.region, '') NOT IN ('US', 'EU', 'TS') THEN 'bad_region'
        WHEN coalesce(partition_id, 0) <= 0 THEN 'unknown_account' END AS refusal
    FROM job_requests r LEFT JOIN accounts_partitions USING (region, account_name)
    WHERE job_name = 'import_folder'),
applied AS (
    SELECT request_id, partition_id AS tenant_id,
           if(EXISTS (
               FROM cfas_account_settings c
               WHERE c.region = s.region AND cfas_cfac_id = partition_id),
              folder, NULL) AS cfas_import_folder,
           folder AS import_dir, 'INSERT_NEVER' AS default_product_assignment,
           'INSERT_SOLID' AS default_pricing_rule, false AS in_process
    FROM screened s
    WHERE refusal IS NULL
    QUALIFY request_id = max(request_id) OVER (PARTITION BY region, partition_id))
SELECT request_id, coalesce(refusal, if(tenant_id IS NULL, 'superseded', 'applied')) AS status,
       applied.* EXCLUDE (request_id)
FROM screened LEFT JOIN applied USING (request_id)
