SELECT region, account_name, file_name, split_part(file_name, '.', 1) AS schema_name,
       if(len(split(file_name, '.')) > 2, array_to_string(split(file_name, '.')[2:-2], '.'), NULL)
           AS table_name,
       count(*) AS line_count,
       count(*) FILTER (starts_with(line_text, 'REPLACE')) AS statement_lines,
       sum(strlen(line_text) + 1)::BIGINT AS byte_count
FROM dump_lines
WHERE ends_with(file_name, '.sql')
GROUP BY region, account_name, file_name
