-- uses: hosts_as_last_seen
SELECT cluster_name,
       arg_min(host, place) FILTER (eligible AND (replicas > 0 OR cluster_size = 1)) AS write_host,
       arg_min(host, place) FILTER (eligible AND (replicas = 0 OR cluster_size = 1)) AS read_host,
       count(*) FILTER (eligible AND replicas > 0) AS primaries
FROM (SELECT *, port_open AND replica_hosts IS NOT NULL AS eligible FROM hosts_as_last_seen)
GROUP BY cluster_name
