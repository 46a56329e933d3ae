-- uses: read_monitor_log
SELECT source, date_trunc('hour', ts) AS hour_start, count(*) AS line_count,
       count(*) FILTER (level IS NULL AND message = 'Script started') AS runs_started,
       count(*) FILTER (level IS NULL AND message = 'Script finished') AS runs_finished,
       count(*) FILTER (level = 'WARNING') AS warnings,
       count(*) FILTER (level = 'ERROR') AS errors,
       max(lag_s) AS max_lag_s
FROM read_monitor_log
WHERE ts IS NOT NULL
GROUP BY ALL
