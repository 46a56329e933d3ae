-- uses: lag_pairs
WITH lines AS (
    SELECT host, regr_slope(ln(1 + next_lag), ln(1 + lag_s)) AS slope,
           regr_intercept(ln(1 + next_lag), ln(1 + lag_s)) AS intercept
    FROM lag_pairs
    WHERE next_lag IS NOT NULL
    GROUP BY host
    HAVING count(*) >= 10 AND count(DISTINCT lag_s) > 1 AND count(DISTINCT next_lag) > 1)
SELECT *, exp(intercept + slope * ln(1 + last_lag_s)) - 1 AS next_lag_s
FROM (
    SELECT host, count(next_lag) AS pairs, last(lag_s ORDER BY probed_at, probe_id) AS last_lag_s
    FROM lag_pairs
    GROUP BY host)
LEFT JOIN lines USING (host)
