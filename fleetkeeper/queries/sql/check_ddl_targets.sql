-- uses: known_regions
WITH steps AS (
    SELECT request_id, k.region, generate_subscripts(ddl_steps, 1)::INT AS step_no,
           unnest(ddl_steps) AS step
    FROM (SELECT DISTINCT * FROM job_requests WHERE job_name = 'migrate') r
    JOIN known_regions k ON k.region = r.region OR (r.region = 'ALL' AND k.region IN ('US', 'EU'))),
judged AS (
    SELECT request_id, s.region, step_no, step.script_name, step.verb, CASE
        WHEN NOT ends_with(coalesce(step.script_name, ''), '.sql') THEN 'not_sql'
        WHEN step.verb = 'create_table' AND c.region IS NOT NULL THEN 'table_exists'
        WHEN step.verb IN ('drop_table', 'alter_table', 'create_index') AND c.region IS NULL
            THEN 'missing_table'
        ELSE 'ok' END AS status
    FROM steps s
    LEFT JOIN partitions_by_instance c
        ON c.region = s.region
            AND c.schema_name = step.schema_name AND c.table_name = step.table_name)
SELECT *, coalesce(bool_and(status = 'ok') OVER (
    PARTITION BY request_id, region ORDER BY step_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS reached
FROM judged
