-- uses: classify_health, proxy_failures, lag_hysteresis, raised_alerts
SELECT sweep_id, min(p.probed_at) AS started_at, max(p.probed_at) AS ended_at, count(*) AS probes,
       count(*) FILTER (p.host NOT IN (SELECT host FROM db_hosts)) AS unlisted,
       count(*) FILTER (level = 'ERROR') + coalesce(sum(closed), 0)::BIGINT AS errors,
       count(*) FILTER (level = 'WARNING') AS warnings,
       coalesce(sum(sent), 0)::BIGINT AS alerts,
       count(*) FILTER (changed) AS mode_changes
FROM (SELECT DISTINCT * FROM host_probes) p
LEFT JOIN classify_health USING (probe_id)
LEFT JOIN lag_hysteresis USING (probe_id)
LEFT JOIN (SELECT probe_id, count(*) AS closed FROM proxy_failures GROUP BY ALL) USING (probe_id)
LEFT JOIN (SELECT probe_id, count(*) AS sent FROM raised_alerts GROUP BY ALL) USING (probe_id)
GROUP BY sweep_id
