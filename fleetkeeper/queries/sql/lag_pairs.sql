-- Each lag sample with its host's next sample, if that follows within two minutes.
-- uses: extract_status, database_hosts
SELECT probe_id, host, region, probed_at, lag_s, lead(probed_at) OVER history AS next_at,
       if(next_at <= probed_at + INTERVAL 120 SECONDS, lead(lag_s) OVER history, NULL) AS next_lag
FROM extract_status JOIN database_hosts USING (host)
WHERE lag_s IS NOT NULL
WINDOW history AS (PARTITION BY host ORDER BY probed_at, probe_id)
