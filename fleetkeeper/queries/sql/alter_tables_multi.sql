-- uses: add_columns
WITH items AS (
    SELECT * EXCLUDE (uvli_note, uvli_updated_at), false AS uvli_include_positive_price,
           uvli_note, uvli_updated_at
    FROM uvli_line_items),
users AS (SELECT * RENAME (cfus_name AS cfus_full_name), ';' AS cfus_separator FROM cfus_users),
filled AS (
    SELECT 'cfas_account_settings' AS table_name, to_json(t) AS counts
    FROM (SELECT count(COLUMNS(*)) FROM add_columns) t
    UNION ALL
    SELECT 'uvli_line_items', to_json(t) FROM (SELECT count(COLUMNS(*)) FROM items) t
    UNION ALL
    SELECT 'cfus_users', to_json(t) FROM (SELECT count(COLUMNS(*)) FROM users) t)
SELECT table_name, column_name, list_position(json_keys(counts), column_name) AS column_no,
       (counts ->> 'region')::BIGINT AS row_count,
       row_count - (counts ->> column_name)::BIGINT AS null_count,
       if(column_name IN ('cfas_enable_approver_duplication', 'uvli_include_positive_price',
                          'cfas_enable_product_rules_lazy_loading', 'cfus_separator'),
          row_count, NULL) AS default_count
FROM (SELECT *, unnest(json_keys(counts)) AS column_name FROM filled)
