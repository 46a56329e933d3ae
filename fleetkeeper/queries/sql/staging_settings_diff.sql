WITH settings AS (
    SELECT region, setting_key, setting_value
    FROM side_table_rows
    WHERE table_name = 'cfss_server_settings'),
production AS (FROM settings WHERE region IN ('US', 'EU')),
staging AS (
    SELECT * REPLACE (right(region, 2) AS region)
    FROM settings
    WHERE region IN ('STAGE-US', 'STAGE-EU'))
SELECT region, setting_key, side, count(*) AS copies
FROM (
    SELECT *, 'production' AS side FROM (FROM production EXCEPT ALL FROM staging)
    UNION ALL
    SELECT *, 'staging' FROM (FROM staging EXCEPT ALL FROM production))
GROUP BY ALL
