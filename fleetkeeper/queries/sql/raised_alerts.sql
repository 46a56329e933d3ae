-- The alerts that the probes call for, without their payloads.
-- uses: classify_health, proxy_failures
SELECT probe_id, code,
       unnest(if(code = 'primary_down', ['slack', 'telegram'], ['slack'])) AS channel,
       host, probed_at, level
FROM classify_health
WHERE notify
UNION ALL
SELECT probe_id, service || '_down', 'slack', host, probed_at, 'ERROR' FROM proxy_failures
