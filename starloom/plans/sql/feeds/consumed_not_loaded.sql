WITH missing AS (
    SELECT 'customer_ct' AS feed, cdc_start_lsn, cdc_command_id, cdc_operation, id
    FROM customer_ct ANTI JOIN stored_dim_customer ON customer_id = id AND start_date = last_modified
    WHERE cdc_operation IN (2, 4)
    UNION
    SELECT 'product_ct' AS feed, cdc_start_lsn, cdc_command_id, cdc_operation, id
    FROM product_ct ANTI JOIN stored_dim_product ON product_id = id AND start_date = last_modified
    WHERE cdc_operation IN (2, 4)
    UNION
    SELECT 'supplier_ct' AS feed, cdc_start_lsn, cdc_command_id, cdc_operation, id
    FROM supplier_ct ANTI JOIN stored_dim_supplier ON supplier_id = id AND start_date = last_modified
    WHERE cdc_operation IN (2, 4)
    UNION
    SELECT 'order_ct' AS feed, cdc_start_lsn, cdc_command_id, cdc_operation, id
    FROM order_ct ANTI JOIN stored_fact ON order_id = id
    WHERE cdc_operation = 2
    UNION
    SELECT 'order_item_ct' AS feed, cdc_start_lsn, cdc_command_id, cdc_operation, id
    FROM order_item_ct ANTI JOIN stored_fact ON order_item_id = id
    WHERE cdc_operation = 2
)
SELECT feed, '0x' || lower(hex(cdc_start_lsn)) AS start_lsn, cdc_command_id AS command_id,
       cdc_operation AS operation, id
FROM missing m
WHERE EXISTS (SELECT 1 FROM consumed_lsn l WHERE l.feed = m.feed AND l.start_lsn = m.cdc_start_lsn)
