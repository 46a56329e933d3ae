SELECT uvli_id, region, uvli_cfac_id, uvli_quote_id, uvli_sku AS uvli_product_code, uvli_quantity,
       uvli_price, months AS uvli_term, uvli_mdpi_disable_rounding, uvli_updated_at,
       i.uvli_term IS NOT NULL AND months IS NULL AS term_lost,
       uvli_quantity IS NULL AS quantity_missing
FROM (
    SELECT *, try_cast(regexp_extract(uvli_term, '^ *([+-]?\d+) *$', 1) AS INT) AS months
    FROM uvli_line_items) i
