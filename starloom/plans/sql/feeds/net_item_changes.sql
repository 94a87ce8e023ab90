SELECT '0x' || lower(hex(cdc_start_lsn)) AS start_lsn, cdc_command_id AS command_id, cdc_operation AS operation,
       id AS order_item_id, orderid AS order_id, productid AS product_id, unitprice AS unit_price,
       quantity, last_modified
FROM (SELECT DISTINCT * FROM order_item_ct WHERE cdc_operation IN (1, 2, 4))
QUALIFY cdc_operation <> 4
     OR cdc_command_id = max(cdc_command_id) OVER (PARTITION BY cdc_start_lsn, id, cdc_operation)
