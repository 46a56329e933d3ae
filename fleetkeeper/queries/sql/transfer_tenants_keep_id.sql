-- uses: moves, loaded_rows
SELECT request_id, account_name, src_id AS tenant_id,
       count(*) FILTER (arrived) AS rows_moved,
       count(*) FILTER (arrived AND existed) AS rows_replaced,
       count(arrived) AS rows_after,
       true AS transferred,
       any_value((
           SELECT count(*) FROM side_table_rows a
           WHERE a.table_name = 'cfac_accounts' AND a.region = m.region AND a.cfac_id = m.src_id
             AND NOT m.retire)) AS source_accounts_left
FROM moves m LEFT JOIN loaded_rows USING (request_id)
WHERE keep_id
GROUP BY request_id, account_name, src_id
