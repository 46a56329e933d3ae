-- uses: alter_columns
WITH regions AS (
    SELECT region,
           bool_or(schema_name = 'configuration' AND table_name = 'cxya_trial_plans') AS has_plans,
           bool_or(schema_name = 'configuration' AND table_name = 'uvrn_release_notes') AS has_notes
    FROM partitions_by_instance
    GROUP BY region),
counted AS (
    SELECT region, has_plans, has_notes, count(uvli_id) AS items,
           count(*) FILTER (uvli_price < 0) AS negative,
           count(uvli_id) - count(uvli_product_code) AS no_sku,
           count(*) FILTER (term_lost) AS lost
    FROM regions LEFT JOIN alter_columns USING (region)
    GROUP BY ALL)
SELECT region, steps.*
FROM counted, LATERAL (VALUES
    (1, 'ok', negative, 0),
    (2, if(no_sku > 0, 'violations', 'ok'), items, no_sku),
    (3, if(lost > 0, 'violations', 'ok'), items, lost),
    (4, 'missing_column', 0, 0),
    (5, if(has_plans, 'table_exists', 'ok'), 0, 0),
    (6, if(has_notes, 'ok', 'missing_table'), 0, 0)
) steps(step_no, status, rows_affected, violations)
