-- uses: sweep_probes
SELECT sweep_id, cluster_name, min(probed_at) AS swept_at, CASE
           WHEN NOT bool_or(writes) THEN 'no_writer'
           WHEN count(*) FILTER (writes) > 1 THEN 'split_brain'
           WHEN bool_or(writes AND declared_role = 'replica')
               THEN 'undeclared_writer' END AS finding,
       count(*) FILTER (writes) AS writers,
       arg_min(host, place) FILTER (writes) AS first_writer
FROM (SELECT *, port_open AND replicas > 0 AND upstream_host IS NULL AS writes FROM sweep_probes)
WHERE cluster_size > 1
GROUP BY sweep_id, cluster_name
HAVING finding IS NOT NULL
