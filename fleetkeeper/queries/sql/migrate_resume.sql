WITH due AS (
    SELECT *, region IN ('US', 'EU', 'TS', 'STAGE-US', 'STAGE-EU') AS migrated, (
        SELECT coalesce(list(script_name), []) FROM side_table_rows s
        WHERE s.region = i.region AND table_name = 'schema_changes'
          AND script_name IN ('raise_prices.sql', 'fill_quantity.sql')) AS recorded
    FROM uvli_line_items i)
SELECT region, uvli_cfac_id, uvli_id,
       if(migrated AND NOT list_contains(recorded, 'fill_quantity.sql'),
          coalesce(uvli_quantity, 1), uvli_quantity) AS uvli_quantity,
       (uvli_price + (migrated AND NOT list_contains(recorded, 'raise_prices.sql'))::INT)
           ::DECIMAL(15, 2) AS uvli_price
FROM due
