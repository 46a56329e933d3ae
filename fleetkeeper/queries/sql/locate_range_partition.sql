-- uses: tenant_ranges
SELECT i.region, uvli_cfac_id, uvli_id, coalesce(partition_name, 'pmax') AS partition_name,
       last_id + 1 AS upper_bound
FROM uvli_line_items i
ASOF LEFT JOIN tenant_ranges r ON r.region = i.region AND i.uvli_cfac_id <= r.last_id
