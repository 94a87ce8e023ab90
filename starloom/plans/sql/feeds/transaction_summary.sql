WITH changes AS (
    SELECT 'customer_ct' AS feed, COLUMNS('^cdc_'), id, last_modified FROM customer_ct
    UNION SELECT 'product_ct', COLUMNS('^cdc_'), id, last_modified FROM product_ct
    UNION SELECT 'supplier_ct', COLUMNS('^cdc_'), id, last_modified FROM supplier_ct
    UNION SELECT 'order_ct', COLUMNS('^cdc_'), id, last_modified FROM order_ct
    UNION SELECT 'order_item_ct', COLUMNS('^cdc_'), id, last_modified FROM order_item_ct
)
SELECT '0x' || lower(hex(cdc_start_lsn)) AS start_lsn, max(cdc_commit_time) AS commit_time,
       count(DISTINCT feed) AS feeds,
       count(*) FILTER (cdc_operation = 2) AS inserts,
       count(*) FILTER (cdc_operation = 4) AS updates,
       count(*) FILTER (cdc_operation = 1) AS deletes,
       count(DISTINCT (feed, id)) AS source_rows,
       max(cdc_operation) AS max_operation, max(cdc_command_id) AS max_command
FROM changes GROUP BY cdc_start_lsn
