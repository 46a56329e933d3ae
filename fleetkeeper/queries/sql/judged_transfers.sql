-- Each distinct transfer request with its status and the name's id in both regions.
-- uses: known_regions
WITH counted AS (FROM partitions_by_instance WHERE NOT skip_table),
asked AS (
    SELECT DISTINCT r.* EXCLUDE (ddl_steps), s.partition_id AS src_id, d.partition_id AS held_id,
           coalesce(disable_on_source IN ('Y', 'y'), false) AS retire,
           coalesce(rewrite_in_destination IN ('Y', 'y'), false) AS rewrite,
           coalesce(impersonate_emails IN ('Y', 'y'), false) AS mask
    FROM job_requests r
    LEFT JOIN accounts_partitions s ON s.region = r.region AND s.account_name = r.account_name
    LEFT JOIN accounts_partitions d ON d.region = r.dst_region AND d.account_name = r.account_name
    WHERE job_name IN ('transfer_v1', 'transfer_v2')),
screened AS (
    SELECT *, CASE
        WHEN disable_on_source NOT IN ('', 'Y', 'y', 'N', 'n') THEN 'bad_flag'
        WHEN (SELECT count(*) FROM known_regions k WHERE k.region IN (a.region, a.dst_region)) < 2
            THEN 'bad_region'
        WHEN src_id IS NULL THEN 'missing_on_source'
        WHEN held_id IS NOT NULL AND NOT rewrite THEN 'exists_on_destination'
        WHEN held_id IS NULL AND rewrite THEN 'nothing_to_rewrite'
        WHEN (SELECT count(*) FROM counted c WHERE c.region = a.region)
             > (SELECT count(*) FROM counted c WHERE c.region = a.dst_region)
          OR EXISTS (
                SELECT schema_name, table_name FROM counted c
                WHERE c.region = a.region AND schema_name <> 'openapi'
                EXCEPT
                SELECT schema_name, table_name FROM counted c WHERE c.region = a.dst_region)
            THEN 'catalog_mismatch'
        WHEN (job_name = 'transfer_v1' AND held_id <> src_id) OR EXISTS (
                FROM accounts_partitions p
                WHERE p.account_name <> a.account_name AND (
                    (p.region = a.region AND p.partition_id = a.src_id)
                    OR (p.region = a.dst_region AND p.partition_id = a.held_id)
                    OR (p.region = a.dst_region AND p.partition_id = a.src_id
                        AND a.job_name = 'transfer_v1')))
            THEN 'id_conflict'
        WHEN dry_run IN ('Y', 'y') THEN 'dry_run'
        END AS refusal
    FROM asked a)
SELECT *, CASE
    WHEN refusal IS NOT NULL THEN refusal
    WHEN EXISTS (
        FROM screened e
        WHERE e.refusal IS NULL AND e.request_id < s.request_id AND (
            e.account_name = s.account_name
            OR (e.job_name = 'transfer_v1' AND s.job_name = 'transfer_v1'
                AND e.src_id = s.src_id AND e.dst_region = s.dst_region)))
        THEN 'duplicate'
    ELSE 'ok' END AS status
FROM screened s
