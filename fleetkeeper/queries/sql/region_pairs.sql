-- Every ordered pair of different cataloged regions, each with its list of unskipped tables.
WITH regions AS (
    SELECT region, coalesce(
        list({schema_name: schema_name, table_name: table_name}) FILTER (NOT skip_table), [])
            AS held
    FROM partitions_by_instance
    GROUP BY region)
SELECT a.region AS region_a, b.region AS region_b, a.held AS held_a, b.held AS held_b
FROM regions a JOIN regions b ON a.region <> b.region
