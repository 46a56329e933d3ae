-- uses: known_regions
WITH users AS (
    SELECT region, count(cfus_id) AS users,
           count(cfus_id) FILTER (cfus_login IS NULL) AS no_login,
           count(cfus_id) FILTER (cfus_login IS NULL AND cfus_email IS NULL) AS unfixable
    FROM known_regions LEFT JOIN cfus_users USING (region)
    GROUP BY region),
items AS (
    SELECT region, count(uvli_id) AS items, count(*) FILTER (uvli_price > 0) AS priced
    FROM known_regions LEFT JOIN uvli_line_items USING (region)
    GROUP BY region)
SELECT region, steps.*
FROM users JOIN items USING (region), LATERAL (VALUES
    ('require_login.sql', 1, 'applied', no_login, unfixable = 0),
    ('require_login.sql', 2, if(unfixable = 0, 'applied', 'failed'),
     if(unfixable = 0, users, unfixable), unfixable = 0),
    ('require_login.sql', 3, 'applied', users, unfixable = 0),
    ('add_price_flag.sql', 1, 'applied', items, true),
    ('add_price_flag.sql', 2, 'applied', priced, true),
    ('add_price_flag.sql', 3, 'applied', items, true)
) steps(script_name, step_no, status, row_count, recorded)
