-- The database hosts, numbered from 1 in their cluster's list order.
SELECT *, row_number() OVER (PARTITION BY cluster_name ORDER BY list_pos, host) AS place,
       count(*) OVER (PARTITION BY cluster_name) AS cluster_size
FROM db_hosts
WHERE declared_role IN ('primary', 'replica')
