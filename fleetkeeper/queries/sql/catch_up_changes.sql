WITH latest AS (
    FROM uvli_changes
    QUALIFY row_number() OVER (
        PARTITION BY region, uvli_cfac_id, uvli_id ORDER BY change_seq DESC) = 1)
SELECT k.uvli_id, k.region, k.uvli_cfac_id, v.uvli_quote_id, v.uvli_sku, v.uvli_quantity,
       v.uvli_price, v.uvli_term, v.uvli_mdpi_disable_rounding,
       if(v.change_seq IS NULL, NULL, false) AS uvli_include_positive_price,
       v.uvli_note, v.uvli_updated_at, k.change_seq, k.change_op = 'delete' AS deleted
FROM latest k LEFT JOIN latest v ON v.change_seq = k.change_seq AND v.change_op <> 'delete'
