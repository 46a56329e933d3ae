SELECT region, table_name, row_id, cfac_id, display_name,
       CASE WHEN changed THEN email || '_stage' ELSE email END AS email, changed
FROM (
    SELECT *, coalesce(email <> '' AND NOT ends_with(email, '_stage'), false) AS changed
    FROM side_table_rows
    WHERE table_name IN ('cfco_contacts', 'dhus_users', 'guus_guest_users'))
