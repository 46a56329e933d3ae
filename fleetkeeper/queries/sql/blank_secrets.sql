SELECT region, row_id, setting_key,
       if(region IN ('STAGE-US', 'STAGE-EU') AND setting_key = 'webhook.auth.key',
          '', setting_value) AS setting_value
FROM side_table_rows
WHERE table_name = 'cfss_server_settings'
