-- The accepted transfers when both kinds run together: fresh ids start above the kept ones.
-- uses: moves
SELECT * REPLACE (if(keep_id OR NOT is_new, dst_id, coalesce(greatest(
    (SELECT max(partition_id) FROM accounts_partitions p WHERE p.region = m.dst_region),
    max(dst_id) FILTER (keep_id) OVER (PARTITION BY dst_region)), 0)
    + row_number() OVER (PARTITION BY dst_region, keep_id, is_new ORDER BY account_name)) AS dst_id)
FROM moves m
