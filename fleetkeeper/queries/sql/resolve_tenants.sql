SELECT p.region, p.account_name, a.row_id AS account_row_id, p.partition_id AS tenant_id, a.guid
FROM accounts_partitions p
JOIN side_table_rows a ON a.region = p.region AND a.cfac_id = p.partition_id
WHERE a.table_name = 'cfac_accounts'
