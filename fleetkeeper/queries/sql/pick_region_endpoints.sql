-- uses: pick_endpoints
SELECT region,
       first(write_host ORDER BY primaries = 0, cluster_name)
           FILTER (write_host IS NOT NULL) AS write_host,
       first(read_host ORDER BY primaries = 0, cluster_name)
           FILTER (write_host IS NOT NULL) AS read_host,
       sum(primaries)::BIGINT AS primaries
FROM pick_endpoints
JOIN (SELECT DISTINCT region, cluster_name FROM db_hosts
      WHERE declared_role IN ('primary', 'replica')) USING (cluster_name)
GROUP BY region
