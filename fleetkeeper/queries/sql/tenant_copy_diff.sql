-- uses: tenant_copies
WITH a AS (FROM tenant_copies JOIN uvli_line_items ON region = region_a AND uvli_cfac_id = id_a),
b AS (FROM tenant_copies JOIN uvli_line_items ON region = region_b AND uvli_cfac_id = id_b)
SELECT account_name, region_a, region_b, uvli_id,
       CASE WHEN b.region IS NULL THEN 'only_a' WHEN a.region IS NULL THEN 'only_b'
            ELSE 'changed' END AS difference,
       CASE WHEN difference = 'changed' THEN concat_ws(',',
           if(a.uvli_quote_id IS DISTINCT FROM b.uvli_quote_id, 'uvli_quote_id', NULL),
           if(a.uvli_sku IS DISTINCT FROM b.uvli_sku, 'uvli_sku', NULL),
           if(a.uvli_quantity IS DISTINCT FROM b.uvli_quantity, 'uvli_quantity', NULL),
           if(a.uvli_price IS DISTINCT FROM b.uvli_price, 'uvli_price', NULL),
           if(a.uvli_term IS DISTINCT FROM b.uvli_term, 'uvli_term', NULL),
           if(a.uvli_mdpi_disable_rounding IS DISTINCT FROM b.uvli_mdpi_disable_rounding,
              'uvli_mdpi_disable_rounding', NULL),
           if(a.uvli_note IS DISTINCT FROM b.uvli_note, 'uvli_note', NULL),
           if(a.uvli_updated_at IS DISTINCT FROM b.uvli_updated_at, 'uvli_updated_at', NULL))
       END AS changed_columns
FROM a FULL JOIN b USING (account_name, region_a, region_b, uvli_id)
WHERE changed_columns IS DISTINCT FROM ''
