-- uses: catch_up_changes
SELECT * EXCLUDE (change_seq, deleted) FROM catch_up_changes WHERE NOT deleted
UNION ALL BY NAME
SELECT *, false AS uvli_include_positive_price
FROM uvli_line_items ANTI JOIN catch_up_changes USING (region, uvli_cfac_id, uvli_id)
