-- uses: tenant_ranges, moves
WITH added AS (
    SELECT dst_region AS region, src_id AS last_id, account_name || '_' || src_id AS partition_name,
           (SELECT coalesce(arg_min(r.partition_name, r.last_id), 'pmax') FROM tenant_ranges r
            WHERE r.region = m.dst_region AND r.last_id >= m.src_id) AS split_from
    FROM moves m
    WHERE keep_id
      AND NOT EXISTS (FROM tenant_ranges r WHERE r.region = m.dst_region AND r.last_id = m.src_id)),
regions AS (
    SELECT region FROM tenant_ranges UNION SELECT region FROM added
    UNION SELECT region FROM uvli_line_items),
bounded AS (
    SELECT region, partition_name,
           lag(last_id) OVER (PARTITION BY region ORDER BY last_id NULLS LAST) + 1 AS lower_bound,
           last_id + 1 AS upper_bound, split_from
    FROM (FROM tenant_ranges UNION ALL BY NAME FROM added
          UNION ALL BY NAME SELECT region, 'pmax' AS partition_name FROM regions))
SELECT *, (
    SELECT count(*) FROM uvli_line_items i
    WHERE i.region = b.region
      AND coalesce(uvli_cfac_id >= lower_bound, true)
      AND coalesce(uvli_cfac_id < upper_bound, true)) AS line_items
FROM bounded b
