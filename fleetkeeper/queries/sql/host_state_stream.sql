-- uses: classify_health
SELECT host, probe_id, probed_at, code, lag_s, last_up_at, last_down_at
FROM classify_health JOIN (
    SELECT host, max(probed_at) FILTER (port_open) AS last_up_at,
           max(probed_at) FILTER (NOT port_open) AS last_down_at
    FROM host_probes
    GROUP BY host) USING (host)
QUALIFY row_number() OVER (PARTITION BY host ORDER BY probed_at DESC, probe_id DESC) = 1
