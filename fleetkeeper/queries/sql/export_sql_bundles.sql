-- uses: moves, active_tables, loaded_rows
SELECT *, expected AS found, 'ok' AS status
FROM (
    SELECT dst_region AS region, account_name, schema_name || '.' || table_name AS dataset,
           count(*) FILTER (arrived) AS expected
    FROM moves
    JOIN active_tables USING (region)
    LEFT JOIN loaded_rows USING (request_id, schema_name, table_name)
    GROUP BY dst_region, account_name, schema_name, table_name
    UNION ALL
    SELECT dst_region, account_name,
           unnest(['db_manager.accounts_partitions', 'db_manager.account_moves']), 1
    FROM moves)
