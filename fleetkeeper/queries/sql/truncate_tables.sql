SELECT region, schema_name, table_name, count(*) AS rows_before,
       if(region IN ('STAGE-US', 'STAGE-EU') AND table_name IN ('webhooks', 'webhook_events'),
          0, count(*)) AS rows_after
FROM side_table_rows
GROUP BY region, schema_name, table_name
