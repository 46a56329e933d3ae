-- Each name with each pair of regions that it is registered in.
SELECT a.account_name, a.region AS region_a, b.region AS region_b,
       a.partition_id AS id_a, b.partition_id AS id_b
FROM accounts_partitions a
JOIN accounts_partitions b ON a.account_name = b.account_name AND a.region < b.region
