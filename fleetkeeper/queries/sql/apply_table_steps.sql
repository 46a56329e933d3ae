SELECT region, uvli_cfac_id, uvli_quote_id, count(*) AS line_count,
       sum(uvli_price)::DECIMAL(24, 2) AS total_price,
       coalesce(sum(uvli_price) <= 0, false) AS needs_review
FROM uvli_line_items
WHERE uvli_quote_id IS NOT NULL
GROUP BY ALL
