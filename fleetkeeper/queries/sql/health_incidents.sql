-- uses: classify_health
WITH numbered AS (
    SELECT *, coalesce(level IN ('WARNING', 'ERROR'), false) AS bad,
           count(*) FILTER (coalesce(level, 'INFO') = 'INFO') OVER history AS healthy_so_far,
           lead(probed_at) OVER history AS next_at
    FROM classify_health
    WINDOW history AS (PARTITION BY host ORDER BY probed_at, probe_id))
SELECT first(probe_id ORDER BY probed_at, probe_id) AS first_probe_id, host,
       min(probed_at) AS started_at,
       first(code ORDER BY probed_at, probe_id) AS first_code,
       max(probed_at) AS last_bad_at, count(*) AS probes, count(*) FILTER (notify) AS alerts,
       min(level) AS worst_level,
       last(next_at ORDER BY probed_at, probe_id) AS recovered_at,
       date_sub('second', started_at, recovered_at) AS seconds_to_recover
FROM numbered
WHERE bad
GROUP BY host, healthy_so_far
