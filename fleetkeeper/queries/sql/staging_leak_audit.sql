WITH leaks AS (
    SELECT region, cfus_cfac_id AS tenant_id, 'email' AS kind
    FROM cfus_users WHERE cfus_email NOT IN ('', 'masked@example.com')
    UNION ALL
    SELECT region, cfus_cfac_id, 'password'
    FROM cfus_users WHERE cfus_password NOT IN ('', 'LOCKED')
    UNION ALL
    SELECT region, cfac_id, 'contact' FROM side_table_rows
    WHERE table_name IN ('cfco_contacts', 'dhus_users', 'guus_guest_users')
      AND email <> '' AND NOT ends_with(email, '_stage')
    UNION ALL
    SELECT region, cfas_cfac_id, 'integration'
    FROM cfas_account_settings WHERE cfas_integration_type NOT IN ('', 'NONE')
    UNION ALL
    SELECT region, cfac_id, 'webhook'
    FROM side_table_rows WHERE table_name IN ('webhooks', 'webhook_events'))
SELECT region, tenant_id,
       count(*) FILTER (kind = 'email') AS user_emails,
       count(*) FILTER (kind = 'password') AS user_passwords,
       count(*) FILTER (kind = 'contact') AS contact_emails,
       count(*) FILTER (kind = 'integration') AS integrations,
       count(*) FILTER (kind = 'webhook') AS webhook_rows
FROM leaks
WHERE region IN ('STAGE-US', 'STAGE-EU') AND tenant_id IS NOT NULL
GROUP BY ALL
