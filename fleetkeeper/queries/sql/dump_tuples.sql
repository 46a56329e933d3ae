-- Each tuple of each well-formed statement, with the statement's column names and its literals.
WITH well_formed AS (
    SELECT *, strpos(line_text, ') VALUES ') AS header_end
    FROM dump_lines
    WHERE regexp_full_match(
        regexp_replace(line_text, '''([^''\\]|\\.)*''', '''''', 'gs'),
        replace('REPLACE INTO `\w+` \(`\w+`(, `\w+`)*\) VALUES \(@(,@)*\)(,\(@(,@)*\))*;',
                '@', '(NULL|-?\d+(\.\d+)?|'''')'))),
cut AS (
    SELECT region, account_name, file_name, line_no,
           regexp_extract_all(line_text[:header_end], '`(\w+)`', 1)[2:] AS names,
           regexp_extract_all(
               line_text[header_end + 1:], '(?s)\((''([^''\\]|\\.)*''|[^'')])*\)') AS tuples
    FROM well_formed)
SELECT * EXCLUDE (tuples), generate_subscripts(tuples, 1)::INT AS tuple_no,
       regexp_extract_all(unnest(tuples), '(?s)''([^''\\]|\\.)*''|[-.\w]+') AS literals
FROM cut
