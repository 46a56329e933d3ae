-- Each distinct log line with the real times, if any, in its first and second twenty characters.
WITH stamped AS (
    SELECT DISTINCT *, [
        if(strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S ') = text AND text >= '0001',
           try_cast(text AS TIMESTAMP), NULL)
        FOR text IN [line_text[:20], line_text[21:40]]] AS stamps
    FROM log_lines)
SELECT host AS source, log_name, line_no, line_text, stamps[1] AS ts, stamps[2] AS second_ts
FROM stamped
