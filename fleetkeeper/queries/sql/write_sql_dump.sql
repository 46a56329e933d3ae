WITH spelled AS (
    SELECT *, [
        '''' || replace(replace(replace(replace(
            regexp_replace(text, '([\\''"])', '\\\1', 'g'),
            chr(10), '\n'), chr(13), '\r'), chr(0), '\0'), chr(26), '\Z') || ''''
        FOR text IN [uvli_sku, uvli_term, uvli_note,
                     replace(strftime(uvli_updated_at, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')]
        ] AS quoted
    FROM uvli_line_items)
SELECT region, uvli_cfac_id, uvli_id, '(' || array_to_string([
    coalesce(literal, 'NULL')
    FOR literal IN [uvli_id::TEXT, uvli_cfac_id::TEXT, uvli_quote_id::TEXT, quoted[1],
                    uvli_quantity::TEXT, uvli_price::TEXT, quoted[2],
                    uvli_mdpi_disable_rounding::INT::TEXT, quoted[3], quoted[4]]
    ], ',') || ')' AS tuple_text
FROM spelled
