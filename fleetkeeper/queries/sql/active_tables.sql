-- The tables that move with a tenant.
SELECT region, schema_name, table_name
FROM partitions_by_instance
WHERE NOT skip_table AND schema_name <> 'openapi'
