-- uses: moves, active_tables
SELECT * EXCLUDE (arrives) FROM (
    SELECT *, false AS arrives FROM uvli_line_items
    UNION ALL
    SELECT i.* REPLACE (m.dst_region AS region, m.dst_id AS uvli_cfac_id), true
    FROM uvli_line_items i JOIN moves m ON m.region = i.region AND m.src_id = i.uvli_cfac_id
    WHERE NOT m.keep_id AND m.region IN (
        SELECT region FROM active_tables
        WHERE schema_name = 'configuration' AND table_name = 'uvli_line_items'))
QUALIFY row_number() OVER (PARTITION BY region, uvli_cfac_id, uvli_id ORDER BY arrives DESC) = 1
