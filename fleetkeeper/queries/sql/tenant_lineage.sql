WITH RECURSIVE logged AS (
    SELECT msg_date, regexp_extract(
        log_msg,
        '(?s)^Account .*, old_cfac_id=(\d{1,18}) transfered from ([^ ]+) to ([^ ]+)'
            || ' as new_cfac_id=(\d{1,18})$',
        ['old_id', 'src', 'dst', 'new_id']) AS move
    FROM side_table_rows
    WHERE table_name = 'log_messages' AND msg_date IS NOT NULL),
audited AS (
    SELECT msg_date, move.src, try_cast(move.old_id AS BIGINT) AS old_id,
           move.dst, try_cast(move.new_id AS BIGINT) AS new_id
    FROM logged
    WHERE move.src <> ''),
walk AS (
    SELECT region, account_name, partition_id, region AS origin_region, partition_id AS origin_id,
           0 AS hops, NULL::TIMESTAMP AS first_moved_at
    FROM accounts_partitions
    UNION ALL
    SELECT region, account_name, partition_id, src, old_id, hops + 1, msg_date
    FROM walk JOIN audited ON dst = origin_region AND new_id = origin_id
    WHERE first_moved_at IS NULL OR msg_date < first_moved_at
    QUALIFY row_number() OVER (
        PARTITION BY region, account_name ORDER BY msg_date DESC, src, old_id) = 1)
FROM walk
QUALIFY hops = max(hops) OVER (PARTITION BY region, account_name)
