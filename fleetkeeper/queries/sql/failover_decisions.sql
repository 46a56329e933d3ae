-- uses: read_topology_events, database_hosts
WITH events AS (
    SELECT source, line_no, ts, initiator, c.host AS new_primary, c.cluster_name,
           list_contains(split(live_nodes, ','), c.host) AS candidate_live
    FROM read_topology_events e
    JOIN database_hosts i ON i.host = e.initiator
    JOIN database_hosts c ON c.cluster_name = i.cluster_name AND c.place = if(i.place = 1, 2, 1)
    WHERE event_name = 'master_down')
SELECT source, line_no, action, target, ts, initiator, new_primary, candidate_live
FROM (
    SELECT *, 'promote' AS action, new_primary AS target FROM events
    UNION ALL
    SELECT *, 'reroute', source FROM events
    UNION ALL
    SELECT events.*, 'repoint', host
    FROM events JOIN database_hosts USING (cluster_name)
    WHERE place > 2 AND host <> initiator)
