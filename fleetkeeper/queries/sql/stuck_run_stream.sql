-- uses: run_durations
SELECT source, line_no, started_at,
       CASE WHEN seconds > 60 THEN 'slow' WHEN next_started_at IS NULL THEN 'open'
            ELSE 'overtaken' END AS problem,
       seconds, next_started_at
FROM (
    SELECT *, lead(started_at) OVER (PARTITION BY source ORDER BY line_no) AS next_started_at
    FROM run_durations)
WHERE seconds > 60 OR finished_at IS NULL
