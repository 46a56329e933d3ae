WITH incoming AS (
    SELECT * EXCLUDE (change_seq, changed_at, change_op)
             REPLACE (NULL::TEXT AS uvli_term, false AS uvli_mdpi_disable_rounding)
    FROM uvli_changes
    WHERE change_op <> 'delete'
    QUALIFY row_number() OVER (
        PARTITION BY region, uvli_cfac_id, uvli_id ORDER BY change_seq DESC) = 1)
SELECT *, 'kept' AS origin
FROM uvli_line_items ANTI JOIN incoming USING (region, uvli_cfac_id, uvli_id)
UNION ALL
SELECT incoming.*, if(old.uvli_id IS NULL, 'inserted', 'replaced')
FROM incoming LEFT JOIN uvli_line_items old USING (region, uvli_cfac_id, uvli_id)
