WITH changes AS (
    SELECT 'customer_ct' AS feed, COLUMNS('^cdc_'), id, last_modified FROM customer_ct
    UNION SELECT 'product_ct', COLUMNS('^cdc_'), id, last_modified FROM product_ct
    UNION SELECT 'supplier_ct', COLUMNS('^cdc_'), id, last_modified FROM supplier_ct
    UNION SELECT 'order_ct', COLUMNS('^cdc_'), id, last_modified FROM order_ct
    UNION SELECT 'order_item_ct', COLUMNS('^cdc_'), id, last_modified FROM order_item_ct
),
staged AS (
    SELECT * FROM changes
    WINDOW txn AS (PARTITION BY feed, cdc_start_lsn)
    QUALIFY cdc_operation NOT IN (3, 4)
         OR (cdc_operation = max(cdc_operation) OVER txn AND cdc_command_id = max(cdc_command_id) OVER txn)
),
updates AS (
    SELECT * FROM changes WHERE cdc_operation = 4
    QUALIFY cdc_command_id = max(cdc_command_id) OVER (PARTITION BY feed, cdc_start_lsn, id)
)
SELECT feed, '0x' || lower(hex(cdc_start_lsn)) AS start_lsn, cdc_command_id AS command_id, id, last_modified,
       EXISTS (SELECT 1 FROM staged s WHERE s.feed = u.feed AND s.cdc_start_lsn = u.cdc_start_lsn) AS purged
FROM updates u ANTI JOIN staged USING (feed, cdc_start_lsn, cdc_command_id, cdc_operation)
