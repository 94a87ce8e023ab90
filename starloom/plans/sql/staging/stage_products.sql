SELECT '0x' || lower(hex(cdc_start_lsn)) AS start_lsn, cdc_command_id AS command_id, cdc_operation AS operation,
       id AS product_id, productname AS product_name, supplierid AS supplier_id,
       unitprice AS unit_price, package, isdiscontinued AS is_discontinued,
       last_modified
FROM (SELECT DISTINCT * FROM product_ct)
WINDOW txn AS (PARTITION BY cdc_start_lsn)
QUALIFY cdc_operation NOT IN (3, 4)
     OR (cdc_operation = max(cdc_operation) OVER txn AND cdc_command_id = max(cdc_command_id) OVER txn)
