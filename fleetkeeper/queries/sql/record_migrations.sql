-- uses: check_ddl_targets
WITH clean AS (
    FROM check_ddl_targets QUALIFY bool_and(status = 'ok') OVER (PARTITION BY request_id, region)),
entries AS (
    SELECT c.region, script_name, requested_at AS applied_at, request_id
    FROM clean c JOIN job_requests USING (request_id)
    WHERE dry_run = 'No'
    UNION ALL
    SELECT region, script_name, last_applied, NULL
    FROM side_table_rows
    WHERE table_name = 'schema_changes' AND script_name IS NOT NULL)
SELECT region, script_name, max(applied_at) AS last_applied, count(DISTINCT request_id) AS runs,
       count(request_id) = count(*) AS is_new
FROM entries
GROUP BY ALL
