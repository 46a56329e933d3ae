-- uses: stamped_lines
SELECT source, date_trunc('week', ts)::DATE AS week_start, isoyear(ts)::INT AS iso_year,
       week(ts)::INT AS iso_week, count(*) AS line_count,
       DATE '2025-01-20' - (date_trunc('week', ts)::DATE + 7) >= 16 AS expired
FROM stamped_lines
WHERE log_name = 'monitor' AND ts IS NOT NULL
GROUP BY ALL
