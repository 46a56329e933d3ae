-- uses: region_pairs
SELECT region_a AS src_region, region_b AS dst_region,
       len(held_a) AS src_tables, len(held_b) AS dst_tables, src_tables > dst_tables AS blocked,
       len([t FOR t IN held_a IF t.schema_name <> 'openapi' AND NOT list_contains(held_b, t)])
           AS source_only
FROM region_pairs
