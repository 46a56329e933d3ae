-- uses: flush_signals
SELECT *, flush_mode <> lag(flush_mode, 1, 1) OVER (PARTITION BY host ORDER BY probed_at, probe_id)
              AS changed
FROM (
    SELECT probe_id, host, probed_at, lag_s, coalesce(last_value(signal IGNORE NULLS) OVER (
        PARTITION BY host ORDER BY probed_at, probe_id), 1) AS flush_mode
    FROM flush_signals)
