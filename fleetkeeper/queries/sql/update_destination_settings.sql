-- uses: moves
SELECT m.request_id, s.* REPLACE (
    m.dst_id AS cfas_cfac_id,
    m.dst_region AS region,
    CASE m.dst_region WHEN 'US' THEN 'us.example.com' WHEN 'EU' THEN 'eu.example.com'
                      ELSE cfas_instance_url END AS cfas_instance_url,
    CASE WHEN m.mask THEN 'NONE' ELSE cfas_integration_type END AS cfas_integration_type)
FROM cfas_account_settings s JOIN moves m ON m.region = s.region AND m.src_id = s.cfas_cfac_id
WHERE NOT m.keep_id
