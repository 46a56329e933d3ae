-- uses: flush_signals
SELECT probe_id, host, probed_at, lag_s, signal AS flush_mode
FROM flush_signals
WHERE signal IS NOT NULL AND received_at <= probed_at + INTERVAL 600 SECONDS
QUALIFY signal <> lag(signal, 1, 1) OVER (PARTITION BY host ORDER BY probed_at, probe_id)
