-- uses: sweep_probes
WITH RECURSIVE nodes AS (FROM sweep_probes WHERE port_open),
walk AS (
    SELECT sweep_id, host, host AS here, []::TEXT[] AS passed, 0::HUGEINT AS total FROM nodes
    UNION ALL
    SELECT w.sweep_id, w.host, n.upstream_host, list_append(passed, here), total + n.lag_s
    FROM walk w JOIN nodes n ON n.sweep_id = w.sweep_id AND n.host = w.here
    WHERE n.upstream_host IS NOT NULL AND NOT list_contains(passed, here)),
ends AS (
    SELECT *, list_contains(passed, here) AS ring FROM walk
    QUALIFY len(passed) = max(len(passed)) OVER (PARTITION BY sweep_id, host))
SELECT e.sweep_id, e.host,
       CASE WHEN ring THEN 'ring' WHEN n.host IS NULL THEN 'broken' ELSE 'rooted' END AS outcome,
       if(ring, NULL, here) AS end_host, if(ring, NULL, len(passed))::INT AS hops,
       try_cast(if(ring, NULL, total) AS BIGINT) AS total_lag_s
FROM ends e LEFT JOIN nodes n ON n.sweep_id = e.sweep_id AND n.host = e.here
