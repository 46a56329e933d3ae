-- uses: moves, loaded_rows
SELECT request_id, schema_name, table_name, src_id, dst_id,
       count(*) FILTER (arrived) AS rows_moved,
       count(*) FILTER (arrived AND existed) AS rows_replaced,
       count(*) FILTER (NOT arrived) AS rows_removed,
       count(*) FILTER (arrived) AS rows_after
FROM moves JOIN loaded_rows USING (request_id)
WHERE NOT keep_id
GROUP BY ALL
