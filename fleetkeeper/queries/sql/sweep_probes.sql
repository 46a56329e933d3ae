-- Each database host's latest probe in each sweep.
-- uses: parsed_probes, database_hosts
FROM parsed_probes JOIN database_hosts USING (host)
QUALIFY row_number() OVER (PARTITION BY sweep_id, host ORDER BY probed_at DESC, probe_id DESC) = 1
