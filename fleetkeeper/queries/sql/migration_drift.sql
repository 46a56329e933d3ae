-- uses: known_regions
WITH scripts AS (
    SELECT script_name, list(DISTINCT region) AS regions,
           min(last_applied) AS first_applied, max(last_applied) AS last_applied
    FROM side_table_rows JOIN known_regions USING (region)
    WHERE table_name = 'schema_changes' AND script_name IS NOT NULL
    GROUP BY script_name)
SELECT script_name, region AS missing_in, len(regions) AS applied_regions,
       first_applied, last_applied
FROM scripts JOIN known_regions ON NOT list_contains(regions, region)
