-- uses: validate_bundle, judged_tuples, tenant_rows
WITH bundles AS (
    SELECT region, account_name, CASE
        WHEN NOT bool_or(file_name = account_name || '.sh') THEN 'no_script'
        WHEN count(DISTINCT file_name) FILTER (ends_with(file_name, '.sql')) < 3
            THEN 'too_few_files'
        WHEN EXISTS (
            FROM validate_bundle v
            WHERE v.region = d.region AND v.account_name = d.account_name AND v.status <> 'ok')
            THEN 'incomplete'
        ELSE 'loaded' END AS status
    FROM dump_lines d
    GROUP BY region, account_name),
tuples AS (
    SELECT region, account_name, 'loaded' AS status, reason IS NULL AS good,
           (file_name, try_cast(tenant_id AS BIGINT), try_cast(row_id AS BIGINT)) AS key,
           EXISTS (
               FROM tenant_rows t
               WHERE t.region = j.region AND 'configuration.' || table_name || '.sql' = file_name
                 AND t.tenant_id = try_cast(j.tenant_id AS BIGINT)
                 AND t.row_id = try_cast(j.row_id AS BIGINT)) AS present
    FROM judged_tuples j)
SELECT region, account_name, status,
       count(*) FILTER (good) AS rows_read,
       count(*) FILTER (NOT good) AS rows_rejected,
       count(DISTINCT key) FILTER (good AND NOT present) AS keys_added,
       count(DISTINCT key) FILTER (good AND present) AS keys_replaced
FROM bundles LEFT JOIN tuples USING (region, account_name, status)
GROUP BY ALL
