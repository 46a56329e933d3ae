-- Each database host with its latest probe, if it has one.
-- uses: parsed_probes, database_hosts
FROM database_hosts LEFT JOIN parsed_probes USING (host)
QUALIFY row_number() OVER (PARTITION BY host ORDER BY probed_at DESC, probe_id DESC) = 1
