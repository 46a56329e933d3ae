-- Every version of a row has its place in the order of commits: the table as given, the first half
-- of the feed, the transfer, the second half.
-- uses: moves, active_tables
WITH versions AS (
    SELECT *, [0, 0] AS place, false AS deleted FROM uvli_line_items
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_seq, changed_at, change_op), change_op = 'delete' AS deleted,
           [if(2 * change_seq::HUGEINT <= min(change_seq::HUGEINT) OVER () + max(change_seq) OVER (),
               1, 3), change_seq] AS place
    FROM uvli_changes),
at_transfer AS (
    FROM versions WHERE place[1] < 2
    QUALIFY row_number() OVER (PARTITION BY region, uvli_cfac_id, uvli_id ORDER BY place DESC) = 1),
at_switch AS (
    FROM (FROM versions
          UNION ALL
          SELECT i.* REPLACE (m.dst_region AS region, m.dst_id AS uvli_cfac_id, [2, 0] AS place)
          FROM at_transfer i JOIN moves m ON m.region = i.region AND m.src_id = i.uvli_cfac_id
          WHERE NOT i.deleted AND NOT m.keep_id AND m.region IN (
              SELECT region FROM active_tables
              WHERE schema_name = 'configuration' AND table_name = 'uvli_line_items'))
    QUALIFY row_number() OVER (PARTITION BY region, uvli_cfac_id, uvli_id ORDER BY place DESC) = 1)
SELECT * EXCLUDE (uvli_note, uvli_updated_at, place, deleted), false AS uvli_include_positive_price,
       uvli_note, uvli_updated_at
FROM at_switch
WHERE NOT deleted
