WITH effects AS (
    SELECT region, 'cfus_email' AS rule_name,
           cfus_email IS DISTINCT FROM 'masked@example.com' AS changed
    FROM cfus_users
    UNION ALL
    SELECT region, 'cfus_password', cfus_password IS DISTINCT FROM 'LOCKED' FROM cfus_users
    UNION ALL
    SELECT region, 'cfas_integration_type', cfas_integration_type IS DISTINCT FROM 'NONE'
    FROM cfas_account_settings
    UNION ALL
    SELECT region, table_name, CASE
        WHEN table_name IN ('webhooks', 'webhook_events') THEN true
        WHEN table_name = 'cfss_server_settings'
            THEN setting_key = 'webhook.auth.key' AND setting_value IS DISTINCT FROM ''
        ELSE email <> '' AND NOT ends_with(email, '_stage') END
    FROM side_table_rows),
rules AS (
    SELECT region, unnest([
        'cfus_email', 'cfus_password', 'cfas_integration_type', 'cfco_contacts', 'dhus_users',
        'guus_guest_users', 'cfss_server_settings', 'webhooks', 'webhook_events']) AS rule_name
    FROM (VALUES ('STAGE-US'), ('STAGE-EU')) staging(region))
SELECT region, rule_name, count(effects.region) AS rows_seen,
       count(*) FILTER (changed) AS rows_changed
FROM rules LEFT JOIN effects USING (region, rule_name)
GROUP BY ALL
