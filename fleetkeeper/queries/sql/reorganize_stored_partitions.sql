-- uses: moves, active_tables, tenant_rows, tenant_ranges
WITH arriving AS (FROM moves JOIN active_tables USING (region) WHERE keep_id),
bounds AS (
    SELECT region, schema_name, table_name, last_id,
           arg_min(partition_name, added) AS partition_name, min(added) AS is_new
    FROM (
        SELECT *, false AS added FROM tenant_ranges JOIN active_tables USING (region)
        UNION ALL BY NAME
        SELECT dst_region AS region, schema_name, table_name, src_id AS last_id,
               account_name || '_' || src_id AS partition_name, true AS added
        FROM arriving)
    GROUP BY ALL),
held AS (
    SELECT region, schema_name, table_name, tenant_id, row_id, bool_or(arrives) AS arrived
    FROM (
        SELECT * EXCLUDE (content), false AS arrives FROM tenant_rows
        UNION ALL
        SELECT dst_region, schema_name, table_name, tenant_id, row_id, true
        FROM tenant_rows JOIN arriving USING (region, schema_name, table_name)
        WHERE tenant_id = src_id)
    JOIN active_tables USING (region, schema_name, table_name)
    GROUP BY ALL),
placed AS (
    SELECT h.*, coalesce(partition_name, 'pmax') AS partition_name,
           try(last_id + 1) AS upper_bound, coalesce(is_new, false) AS is_new
    FROM (SELECT *, coalesce(tenant_id, -9223372036854775808) AS place FROM held) h
    ASOF LEFT JOIN bounds b ON h.region = b.region AND h.schema_name = b.schema_name
        AND h.table_name = b.table_name AND h.place <= b.last_id)
SELECT region, schema_name, table_name, partition_name, upper_bound, count(*) AS row_count,
       count(DISTINCT tenant_id) AS tenant_count, count(*) FILTER (arrived) AS rows_arrived, is_new
FROM placed
GROUP BY ALL
