-- One range partition per registered tenant id.
SELECT region, partition_id AS last_id, min(account_name) || '_' || partition_id AS partition_name
FROM accounts_partitions
GROUP BY region, partition_id
