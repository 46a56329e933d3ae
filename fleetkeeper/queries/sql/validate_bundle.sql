-- uses: dump_tuples
WITH listed AS (
    SELECT region, account_name, split_part(line_text, ',', 1) AS dataset,
           arg_max(split_part(line_text, ',', 2), line_no)::BIGINT AS expected
    FROM dump_lines
    WHERE file_name = 'manifest.csv' AND regexp_full_match(line_text, '[^,]+,\d{1,18}')
    GROUP BY ALL),
held AS (
    SELECT region, account_name, left(file_name, -4) AS dataset, count(tuple_no) AS found
    FROM dump_lines LEFT JOIN dump_tuples USING (region, account_name, file_name, line_no)
    WHERE ends_with(file_name, '.sql')
    GROUP BY ALL)
SELECT region, account_name, dataset, expected, found, CASE
    WHEN found IS NULL THEN 'missing_file' WHEN expected IS NULL THEN 'unlisted'
    WHEN found <> expected THEN 'count_mismatch' ELSE 'ok' END AS status
FROM listed FULL JOIN held USING (region, account_name, dataset)
