WITH changes AS (
    SELECT 'customer_ct' AS feed, cdc_start_lsn, cdc_command_id, cdc_operation, id FROM customer_ct
    UNION ALL SELECT 'product_ct', cdc_start_lsn, cdc_command_id, cdc_operation, id FROM product_ct
    UNION ALL SELECT 'supplier_ct', cdc_start_lsn, cdc_command_id, cdc_operation, id FROM supplier_ct
    UNION ALL SELECT 'order_ct', cdc_start_lsn, cdc_command_id, cdc_operation, id FROM order_ct
    UNION ALL SELECT 'order_item_ct', cdc_start_lsn, cdc_command_id, cdc_operation, id FROM order_item_ct
)
SELECT feed, '0x' || lower(hex(cdc_start_lsn)) AS start_lsn, cdc_command_id AS command_id,
       cdc_operation AS operation, id
FROM changes c
WHERE NOT EXISTS (SELECT 1 FROM consumed_lsn l WHERE l.feed = c.feed AND l.start_lsn = c.cdc_start_lsn)
