SELECT probe_id, service, sweep_id, host, probed_at, port,
       row_number() OVER (PARTITION BY sweep_id ORDER BY list_pos, host, probe_id, port) = 1
           AS first_in_sweep
FROM (
    SELECT *, 'router' AS service, 3306 AS port FROM host_probes WHERE NOT port_open
    UNION
    SELECT *, 'admin', 8989 FROM host_probes WHERE NOT admin_port_open)
JOIN db_hosts USING (host)
WHERE declared_role = 'proxy'
