-- uses: requested_tenants, active_tables, tenant_rows
SELECT t.region, t.account_name, a.schema_name, a.table_name, t.partition_id AS tenant_id,
       count(r.row_id) AS row_count
FROM requested_tenants t
JOIN active_tables a ON a.region = t.region
LEFT JOIN tenant_rows r ON r.region = t.region AND r.tenant_id = t.partition_id
                       AND r.schema_name = a.schema_name AND r.table_name = a.table_name
GROUP BY ALL
