-- uses: stamped_lines
WITH markers AS (
    SELECT *, line_text[21:] = 'Script started' AS is_start,
           max(if(is_start, line_no, NULL)) OVER (PARTITION BY source ORDER BY line_no) AS start_no
    FROM stamped_lines
    WHERE log_name = 'monitor' AND ts IS NOT NULL
      AND line_text[21:] IN ('Script started', 'Script finished'))
SELECT source, start_no AS line_no, any_value(ts) FILTER (is_start) AS started_at,
       arg_max(ts, m.line_no) FILTER (NOT is_start) AS finished_at,
       date_sub('second', started_at, finished_at) AS seconds
FROM markers m
WHERE start_no IS NOT NULL
GROUP BY source, start_no
