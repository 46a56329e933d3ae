-- uses: stamped_lines
WITH cut AS (
    SELECT *, if(ts IS NULL, NULL, line_text[if(second_ts IS NULL, 21, 41):]) AS rest,
           nullif(regexp_extract(rest, '^\[(INFO|WARNING|ERROR)\] ', 1), '') AS level,
           regexp_replace(rest, '^\[(INFO|WARNING|ERROR)\] ', '') AS said,
           regexp_extract(said, '([^ ]+)( \(master\)| \(slave\))? IP:', ['word', 'label'])
               AS subject
    FROM stamped_lines
    WHERE log_name = 'monitor' AND trim(line_text, ' ') <> '')
SELECT source, line_no, ts, level, nullif(subject.word, '') AS subject_host,
       CASE subject.label WHEN ' (master)' THEN 'primary'
                          WHEN ' (slave)' THEN 'replica' END AS role,
       try_cast(regexp_extract(said, '(?s)^Replication lag on .* is (\d{1,18})$', 1) AS BIGINT)
           AS lag_s,
       coalesce(said, line_text) AS message
FROM cut
