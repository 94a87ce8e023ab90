WITH days AS (
    SELECT *, cdc_commit_time::DATE AS commit_day, count(*) OVER day AS changes,
           first(cdc_operation) OVER (day ORDER BY cdc_start_lsn, cdc_command_id, cdc_operation) <> 2 AS existed,
           cdc_operation <> 1 AS remains
    FROM (SELECT DISTINCT * FROM order_ct WHERE cdc_operation IN (1, 2, 4))
    WINDOW day AS (PARTITION BY id, cdc_commit_time::DATE)
    QUALIFY row_number() OVER (day ORDER BY cdc_start_lsn DESC, cdc_command_id DESC, cdc_operation DESC) = 1
)
SELECT commit_day, id AS order_id,
       CASE WHEN existed AND remains THEN 'update' WHEN remains THEN 'insert' ELSE 'delete' END AS effect,
       changes, customerid AS customer_id, totalamount AS total_amount, last_modified
FROM days WHERE existed OR remains
