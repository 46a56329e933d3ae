-- Each tuple of the three dumped tables, with its key and the reason, if any, to reject it.
-- uses: dump_tuples
WITH declared AS (
    SELECT 'configuration.cfas_account_settings.sql' AS file_name, column_name, column_type
    FROM (DESCRIBE SELECT * EXCLUDE (region) FROM cfas_account_settings)
    UNION ALL
    SELECT 'configuration.cfus_users.sql', column_name, column_type
    FROM (DESCRIBE SELECT * EXCLUDE (region) FROM cfus_users)
    UNION ALL
    SELECT 'configuration.uvli_line_items.sql', column_name, column_type
    FROM (DESCRIBE SELECT * EXCLUDE (region) FROM uvli_line_items)),
cells AS (
    SELECT *, unnest(names) AS column_name, unnest(literals[:len(names)]) AS literal
    FROM dump_tuples
    WHERE file_name IN (SELECT file_name FROM declared)),
typed AS (
    SELECT *, literal = 'NULL' OR CASE column_type
        WHEN 'VARCHAR' THEN starts_with(literal, '''')
        WHEN 'BOOLEAN' THEN literal IN ('0', '1')
        WHEN 'BIGINT'
            THEN regexp_full_match(literal, '-?\d+') AND try_cast(literal AS BIGINT) IS NOT NULL
        WHEN 'INTEGER'
            THEN regexp_full_match(literal, '-?\d+') AND try_cast(literal AS INTEGER) IS NOT NULL
        WHEN 'DECIMAL(14,2)' THEN regexp_full_match(literal, '-?0*\d{1,12}(\.\d\d?)?')
        WHEN 'TIMESTAMP' THEN
            regexp_full_match(
                literal, '''\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?''')
            AND coalesce(year(try_cast(literal[2:-2] AS TIMESTAMP)) > 0, false)
        END AS fits
    FROM cells LEFT JOIN declared USING (file_name, column_name))
SELECT region, account_name, file_name, line_no, tuple_no, names, literals,
       max(nullif(literal, 'NULL')) FILTER (ends_with(column_name, '_cfac_id')) AS tenant_id,
       if(file_name = 'configuration.cfas_account_settings.sql', '0',
          max(nullif(literal, 'NULL')) FILTER (column_name IN ('cfus_id', 'uvli_id'))) AS row_id,
       CASE
           WHEN count(DISTINCT column_name) FILTER (column_type IS NOT NULL) < len(names)
               THEN 'bad_columns'
           WHEN len(literals) <> len(names) THEN 'value_count'
           WHEN tenant_id IS NULL OR row_id IS NULL THEN 'null_key'
           WHEN NOT bool_and(fits) THEN 'bad_value' END AS reason
FROM typed
GROUP BY region, account_name, file_name, line_no, tuple_no, names, literals
