-- uses: joint_moves, active_tables, mask_suffix
WITH people AS (
    SELECT region, 'configuration' AS schema_name, 'cfus_users' AS table_name,
           cfus_cfac_id AS src_id, cfus_id AS row_id,
           'masked@example.com' AS email, 'LOCKED' AS password
    FROM cfus_users
    UNION ALL
    SELECT region, s.schema_name, table_name, m.cfac_id, row_id, m.email, NULL
    FROM mask_suffix m JOIN side_table_rows s USING (region, table_name, row_id))
SELECT request_id, table_name, row_id, dst_region, dst_id, email, password
FROM people
JOIN active_tables USING (region, schema_name, table_name)
JOIN joint_moves USING (region, src_id)
WHERE mask
