-- uses: parsed_probes
SELECT probe_id, host, probed_at, io_running, sql_running, lag_s, upstream_host FROM parsed_probes
