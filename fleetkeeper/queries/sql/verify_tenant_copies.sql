-- uses: tenant_copies, tenant_rows
WITH a AS (FROM tenant_copies JOIN tenant_rows ON region = region_a AND tenant_id = id_a),
b AS (FROM tenant_copies JOIN tenant_rows ON region = region_b AND tenant_id = id_b)
SELECT account_name, region_a, region_b, table_name,
       count(a.region) AS rows_a, count(b.region) AS rows_b,
       count(*) - count(b.region) AS only_a, count(*) - count(a.region) AS only_b,
       only_a + only_b = 0 AS identical
FROM a FULL JOIN b USING (account_name, region_a, region_b, table_name, content)
GROUP BY account_name, region_a, region_b, table_name
