-- uses: joint_moves
SELECT request_id, side, CASE side WHEN 'source' THEN region ELSE dst_region END AS region,
       CASE WHEN keep_id THEN 'TRANSFER ACCOUNT' ELSE 'ACCOUNT TRANSFER' END AS logger,
       TIMESTAMP '2025-01-20' AS msg_date,
       'Account ' || account_name || CASE
           WHEN NOT keep_id THEN ', old_cfac_id=' || src_id || ' transfered from ' || m.region
                                 || ' to ' || dst_region || ' as new_cfac_id=' || dst_id
           WHEN side = 'source' THEN ', cfac_id=' || src_id || ' transfered to ' || dst_region
           ELSE ', cfac_id=' || src_id || ' transfered from ' || m.region END AS log_msg
FROM (SELECT *, unnest(['source', 'destination']) AS side FROM joint_moves) m
