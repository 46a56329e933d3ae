-- uses: hosts_as_last_seen
SELECT host, cluster_name, declared_role, probed_at, if(port_open, replicas, NULL) AS replica_count,
       CASE WHEN probe_id IS NULL THEN 'unknown' WHEN NOT port_open THEN 'unreachable'
            WHEN replicas > 0 THEN 'primary' ELSE 'replica' END AS observed_role,
       observed_role = declared_role AS as_declared
FROM hosts_as_last_seen
