-- Each distinct database probe with the flush mode that it sets, if any.
-- uses: parsed_probes, database_hosts
SELECT probe_id, host, probed_at, received_at, lag_s,
       CASE WHEN port_open AND replicas = 0 AND io_running = 'Yes' AND sql_running = 'Yes'
            THEN CASE WHEN lag_s >= 100 THEN 2 WHEN lag_s <= 10 THEN 1 END END AS signal
FROM parsed_probes JOIN database_hosts USING (host)
