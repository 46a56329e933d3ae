-- uses: tenant_rows, active_tables
SELECT *, rank() OVER (PARTITION BY region ORDER BY rows_moving DESC) AS size_rank
FROM (
    SELECT p.region, p.account_name, p.partition_id,
           count(DISTINCT (a.schema_name, a.table_name)) FILTER (a.region IS NOT NULL)
               AS tables_moving,
           count(a.region) AS rows_moving,
           count(t.region) - count(a.region) AS rows_left
    FROM accounts_partitions p
    LEFT JOIN tenant_rows t ON t.region = p.region AND t.tenant_id = p.partition_id
    LEFT JOIN active_tables a
        ON a.region = t.region AND a.schema_name = t.schema_name AND a.table_name = t.table_name
    GROUP BY ALL)
