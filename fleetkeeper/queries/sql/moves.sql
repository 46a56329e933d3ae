-- The accepted transfers with their destination ids.
-- uses: judged_transfers
SELECT request_id, account_name, region, dst_region, src_id, retire, mask,
       job_name = 'transfer_v1' AS keep_id, held_id IS NULL AS is_new,
       CASE WHEN keep_id THEN src_id ELSE coalesce(
           held_id,
           (SELECT coalesce(max(partition_id), 0) FROM accounts_partitions p
            WHERE p.region = j.dst_region)
           + row_number() OVER (PARTITION BY job_name, dst_region, held_id ORDER BY account_name))
       END AS dst_id
FROM judged_transfers j
WHERE status = 'ok'
