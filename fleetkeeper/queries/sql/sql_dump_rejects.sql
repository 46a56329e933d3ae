-- uses: judged_tuples
SELECT region, account_name, file_name, line_no, coalesce(tuple_no, 0) AS tuple_no,
       if(t.tuple_no IS NULL, 'malformed', t.reason) AS reason
FROM dump_lines LEFT JOIN judged_tuples t USING (region, account_name, file_name, line_no)
WHERE file_name IN ('configuration.cfas_account_settings.sql', 'configuration.cfus_users.sql',
                    'configuration.uvli_line_items.sql')
  AND trim(line_text, ' ') <> '' AND line_text[:2] NOT IN ('--', '/*')
  AND (t.tuple_no IS NULL OR t.reason IS NOT NULL)
