SELECT CASE WHEN cdc_operation = 2 THEN 'insert' WHEN cdc_operation IN (3, 4) THEN 'update'
            WHEN cdc_operation = 1 THEN 'delete' ELSE 'other' END AS route,
       cdc_commit_time::DATE AS commit_day, count(*) AS change_rows,
       count(DISTINCT id) AS orders, count(DISTINCT cdc_start_lsn) AS transactions
FROM (SELECT DISTINCT * FROM order_ct)
GROUP BY ALL
