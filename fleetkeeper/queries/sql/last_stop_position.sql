WITH stops AS (
    SELECT *, try_cast(line_text[:26] AS TIMESTAMP) AS stopped_at, split(line_text, ' ') AS fields
    FROM log_lines
    WHERE log_name = 'error' AND contains(line_text, 'replication stopped'))
SELECT host, line_no, stopped_at, nullif(replace(fields[15], '''', ''), '') AS log_file,
       if(regexp_full_match(fields[-1], '\d{1,18}'), fields[-1], NULL)::BIGINT AS log_pos
FROM stops
WHERE strftime(stopped_at, '%Y-%m-%dT%H:%M:%S.%fZ ') = line_text[:28] AND year(stopped_at) > 0
QUALIFY row_number() OVER (PARTITION BY host ORDER BY line_no DESC) = 1
