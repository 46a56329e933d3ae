-- uses: moves
SELECT region, row_id, cfac_id, guid, display_name
FROM side_table_rows a
WHERE table_name = 'cfac_accounts' AND NOT EXISTS (
    FROM moves m WHERE keep_id AND retire AND m.region = a.region AND m.src_id = a.cfac_id)
