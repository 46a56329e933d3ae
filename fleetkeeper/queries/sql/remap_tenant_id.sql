WITH partners AS (
    SELECT p.region, p.partition_id AS uvli_cfac_id, min(s.partition_id) AS partner
    FROM accounts_partitions p
    JOIN accounts_partitions s
        ON s.account_name = p.account_name AND s.region = 'STAGE-' || p.region
    GROUP BY ALL)
SELECT uvli_id, region, uvli_cfac_id, coalesce(partner, uvli_cfac_id) AS new_cfac_id,
       partner IS NOT NULL AS remapped, i.* EXCLUDE (uvli_id, region, uvli_cfac_id)
FROM uvli_line_items i LEFT JOIN partners USING (region, uvli_cfac_id)
