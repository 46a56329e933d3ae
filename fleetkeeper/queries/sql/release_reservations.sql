-- uses: joint_moves, tenant_rows, active_tables
SELECT request_id, account_name, region, dst_region, dst_id, 'released' AS status, name_freed,
       NOT name_freed AS registered
FROM (
    SELECT *, is_new AND NOT EXISTS (
        FROM tenant_rows r JOIN active_tables USING (region, schema_name, table_name)
        WHERE r.region = m.dst_region AND r.tenant_id = m.dst_id) AS name_freed
    FROM joint_moves m)
