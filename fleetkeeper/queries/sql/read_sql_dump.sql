-- uses: judged_tuples
WITH decoded AS (
    SELECT *, [
        CASE WHEN starts_with(literal, '''') THEN coalesce(array_to_string([
                 CASE piece WHEN '\n' THEN chr(10) WHEN '\r' THEN chr(13) WHEN '\0' THEN chr(0)
                            WHEN '\Z' THEN chr(26)
                            ELSE if(starts_with(piece, '\'), piece[2:], piece) END
                 FOR piece IN regexp_extract_all(literal[2:-2], '(?s)\\.|[^\\]+')], ''), '')
             ELSE nullif(literal, 'NULL') END
        FOR literal IN literals] AS texts
    FROM judged_tuples
    WHERE file_name = 'configuration.uvli_line_items.sql' AND reason IS NULL)
SELECT region, account_name, line_no, tuple_no,
       v['uvli_id']::BIGINT AS uvli_id,
       v['uvli_cfac_id']::BIGINT AS uvli_cfac_id,
       v['uvli_quote_id']::BIGINT AS uvli_quote_id,
       v['uvli_sku'] AS uvli_sku,
       v['uvli_quantity']::INT AS uvli_quantity,
       v['uvli_price']::DECIMAL(14, 2) AS uvli_price,
       v['uvli_term'] AS uvli_term,
       map_contains(v, 'uvli_mdpi_disable_rounding') AND v['uvli_mdpi_disable_rounding'] = '1'
           AS uvli_mdpi_disable_rounding,
       v['uvli_note'] AS uvli_note,
       v['uvli_updated_at']::TIMESTAMP AS uvli_updated_at
FROM (SELECT *, map(names, texts) AS v FROM decoded)
