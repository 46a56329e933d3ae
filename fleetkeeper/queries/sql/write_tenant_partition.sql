-- uses: moves
WITH stored AS (
    FROM (
        SELECT region, cfus_cfac_id, cfus_id, cfus_active, false AS arrives FROM cfus_users
        UNION ALL
        SELECT m.dst_region, cfus_cfac_id, cfus_id, cfus_active, true
        FROM cfus_users u JOIN moves m ON m.region = u.region AND m.src_id = u.cfus_cfac_id
        WHERE m.keep_id)
    QUALIFY row_number() OVER (
        PARTITION BY region, cfus_cfac_id, cfus_id ORDER BY arrives DESC) = 1)
SELECT region, cfus_cfac_id, count(*) AS user_rows, count(*) FILTER (cfus_active) AS active_rows,
       EXISTS (
           FROM moves m WHERE keep_id AND m.dst_region = s.region AND m.dst_id = s.cfus_cfac_id
       ) AS arrived
FROM stored s
GROUP BY region, cfus_cfac_id
