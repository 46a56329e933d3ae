-- uses: failover_decisions, database_hosts
WITH RECURSIVE events AS (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY line_no) AS turn
    FROM failover_decisions
    WHERE action = 'reroute'),
holders AS (
    SELECT source, turn, d.host AS holder
    FROM events
    LEFT JOIN db_hosts s ON s.host = source
    LEFT JOIN database_hosts d ON d.cluster_name = s.cluster_name AND place = 1
    WHERE turn = 1
    UNION ALL
    SELECT source, turn + 1, if(holder = initiator, new_primary, holder)
    FROM holders JOIN events USING (source, turn))
SELECT source, line_no, ts, initiator, new_primary, holder AS holder_before,
       if(holder = initiator, new_primary, holder) AS holder_after,
       coalesce(holder = initiator, false) AS moved
FROM events JOIN holders USING (source, turn)
