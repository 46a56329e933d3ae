-- uses: classify_health, lag_hysteresis
SELECT c.host, c.probed_at::DATE AS probe_date, count(*) AS probes,
       avg(port_open::INT) AS availability,
       count(*) FILTER (code = 'replication_broken') AS broken_probes,
       max(c.lag_s) AS max_lag_s, avg(c.lag_s) AS mean_lag_s,
       count(*) FILTER (flush_mode = 2) AS relaxed_probes
FROM classify_health c
JOIN lag_hysteresis USING (probe_id)
JOIN (SELECT DISTINCT probe_id, port_open FROM host_probes) USING (probe_id)
GROUP BY ALL
