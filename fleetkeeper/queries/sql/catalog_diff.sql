-- uses: region_pairs
SELECT region_a, region_b, t.schema_name, t.table_name,
       CASE WHEN list_contains(held_a, t) THEN region_a ELSE region_b END AS only_in
FROM (SELECT *, unnest(held_a || held_b) AS t FROM region_pairs)
WHERE region_a < region_b AND list_contains(held_a, t) <> list_contains(held_b, t)
