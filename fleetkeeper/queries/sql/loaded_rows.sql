-- Per move, the tenant's destination rows in moving tables: whether each arrived or was there.
-- uses: moves, tenant_rows, active_tables
WITH seen AS (
    SELECT m.request_id, m.region, t.schema_name, t.table_name, t.row_id, true AS arrives
    FROM moves m JOIN tenant_rows t ON t.region = m.region AND t.tenant_id = m.src_id
    UNION ALL
    SELECT m.request_id, m.region, t.schema_name, t.table_name, t.row_id, false
    FROM moves m JOIN tenant_rows t ON t.region = m.dst_region AND t.tenant_id = m.dst_id)
SELECT request_id, schema_name, table_name, row_id,
       bool_or(arrives) AS arrived, bool_or(NOT arrives) AS existed
FROM seen JOIN active_tables USING (region, schema_name, table_name)
GROUP BY ALL
