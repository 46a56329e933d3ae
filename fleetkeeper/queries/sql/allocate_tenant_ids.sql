-- uses: moves
SELECT request_id, account_name, region, dst_region, src_id, dst_id, is_new
FROM moves
WHERE NOT keep_id
