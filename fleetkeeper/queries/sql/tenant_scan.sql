-- uses: requested_tenants
SELECT i.*
FROM uvli_line_items i
SEMI JOIN requested_tenants t ON t.region = i.region AND t.partition_id = i.uvli_cfac_id
