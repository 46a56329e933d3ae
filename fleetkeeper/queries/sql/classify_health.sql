-- uses: parsed_probes, database_hosts
SELECT probe_id, host, probed_at, lag_s, CASE
           WHEN NOT port_open THEN declared_role || '_down'
           WHEN replicas IN (1, 2) THEN 'replicas_missing'
           WHEN replicas >= 3 THEN 'ok'
           WHEN io_running IS DISTINCT FROM 'Yes' OR sql_running IS DISTINCT FROM 'Yes'
               THEN 'replication_broken'
           WHEN lag_s > 3600 THEN 'lag_high'
           ELSE 'lag_info' END AS code,
       CASE code WHEN 'primary_down' THEN 'ERROR' WHEN 'lag_info' THEN 'INFO' WHEN 'ok' THEN NULL
                 ELSE 'WARNING' END AS level,
       code IN ('primary_down', 'replica_down', 'replicas_missing', 'replication_broken') AS notify
FROM parsed_probes JOIN database_hosts USING (host)
