-- uses: last_stop_position, parsed_probes
WITH evidence AS (
    SELECT *,
           (SELECT upstream_host FROM parsed_probes p
            WHERE p.host = s.host AND port_open AND probed_at <= stopped_at
            ORDER BY probed_at DESC, probe_id DESC LIMIT 1) AS upstream_host,
           (SELECT p FROM parsed_probes p
            WHERE p.host = s.host AND probed_at > stopped_at
            ORDER BY probed_at, probe_id LIMIT 1) AS later
    FROM last_stop_position s)
SELECT host, stopped_at, log_file, log_pos, upstream_host, later.probed_at AS checked_at, CASE
    WHEN upstream_host IS NULL THEN 'not_a_replica'
    WHEN log_file IS NULL OR log_pos IS NULL THEN 'no_position'
    WHEN checked_at IS NULL THEN 'unverified'
    WHEN later.port_open AND later.io_running = 'Yes' AND later.sql_running = 'Yes' THEN 'fixed'
    ELSE 'not_fixed' END AS outcome
FROM evidence
