SELECT '0x' || lower(hex(cdc_start_lsn)) AS start_lsn, cdc_command_id AS command_id, cdc_operation AS operation,
       id AS order_id, orderdate AS order_date, ordernumber AS order_number,
       customerid AS customer_id, totalamount AS total_amount,
       last_modified
FROM (SELECT DISTINCT * FROM order_ct)
WINDOW txn AS (PARTITION BY cdc_start_lsn)
QUALIFY cdc_operation NOT IN (3, 4)
     OR (cdc_operation = max(cdc_operation) OVER txn AND cdc_command_id = max(cdc_command_id) OVER txn)
