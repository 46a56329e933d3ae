-- Every row of every tenant table: where it lives, whose it is, and its other values as one text.
SELECT region, 'configuration' AS schema_name, 'cfas_account_settings' AS table_name,
       cfas_cfac_id AS tenant_id, 0::BIGINT AS row_id,
       to_json(struct_pack(*COLUMNS(* EXCLUDE (region, cfas_cfac_id)))) AS content
FROM cfas_account_settings
UNION ALL
SELECT region, 'configuration', 'cfus_users', cfus_cfac_id, cfus_id,
       to_json(struct_pack(*COLUMNS(* EXCLUDE (region, cfus_cfac_id))))
FROM cfus_users
UNION ALL
SELECT region, 'configuration', 'uvli_line_items', uvli_cfac_id, uvli_id,
       to_json(struct_pack(*COLUMNS(* EXCLUDE (region, uvli_cfac_id))))
FROM uvli_line_items
UNION ALL
SELECT region, schema_name, table_name, cfac_id, row_id,
       to_json(struct_pack(*COLUMNS(* EXCLUDE (region, cfac_id))))
FROM side_table_rows
