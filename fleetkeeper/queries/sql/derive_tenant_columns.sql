SELECT region, schema_name, table_name,
       coalesce(NOT skip_table AND schema_name <> 'openapi', false) AS active,
       CASE
           WHEN table_name = 'cfac_accounts' THEN 'cfac_id'
           WHEN table_name = 'dhht_html_template_backup' THEN 'dhht_cfht_cfac_id'
           WHEN table_name IN (
               'iams_in_app_messages', 'ifdq_deleted_quotes', 'pbch_playbook_changes',
               'pbms_multi_system_attributes', 'qcns_quote_changes_notifications',
               'uvrn_release_notes', 'uvsq_shared_quotes') THEN left(table_name, 5) || 'guid'
           ELSE left(table_name, 5) || 'cfac_id' END AS tenant_column
FROM partitions_by_instance
