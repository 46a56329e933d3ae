-- uses: failover_decisions, extract_status
SELECT source, line_no, ts, new_primary, probe_id, lag_s,
       CASE WHEN lag_s IS NULL THEN 'unknown' WHEN lag_s <= 10 THEN 'low'
            WHEN lag_s >= 100 THEN 'high' ELSE 'medium' END AS exposure
FROM failover_decisions
LEFT JOIN extract_status ON host = new_primary AND lag_s IS NOT NULL
                        AND probed_at BETWEEN ts - INTERVAL 10 MINUTES AND ts
WHERE action = 'promote'
QUALIFY row_number() OVER (PARTITION BY source, line_no ORDER BY probed_at DESC, probe_id DESC) = 1
