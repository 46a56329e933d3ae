-- uses: tenant_rows
SELECT region, table_name, tenant_id, count(*) AS row_count, (
    SELECT min(partition_id) FROM accounts_partitions p
    WHERE t.table_name = 'cfas_account_settings' AND p.region = t.region
      AND partition_id > 0 AND partition_id::HUGEINT * 1000000 = t.tenant_id) AS disabled_from
FROM tenant_rows t
WHERE tenant_id IS NOT NULL
  AND NOT EXISTS (FROM accounts_partitions p WHERE p.region = t.region AND partition_id = tenant_id)
GROUP BY region, table_name, tenant_id
