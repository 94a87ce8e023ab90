WITH changes AS (
    SELECT 'customer_ct' AS feed, cdc_start_lsn, cdc_command_id, cdc_operation FROM customer_ct
    UNION ALL SELECT 'product_ct', cdc_start_lsn, cdc_command_id, cdc_operation FROM product_ct
    UNION ALL SELECT 'supplier_ct', cdc_start_lsn, cdc_command_id, cdc_operation FROM supplier_ct
    UNION ALL SELECT 'order_ct', cdc_start_lsn, cdc_command_id, cdc_operation FROM order_ct
    UNION ALL SELECT 'order_item_ct', cdc_start_lsn, cdc_command_id, cdc_operation FROM order_item_ct
),
staged AS (
    SELECT * FROM (SELECT DISTINCT * FROM changes)
    WINDOW txn AS (PARTITION BY feed, cdc_start_lsn)
    QUALIFY cdc_operation NOT IN (3, 4)
         OR (cdc_operation = max(cdc_operation) OVER txn AND cdc_command_id = max(cdc_command_id) OVER txn)
),
unstaged AS (SELECT * FROM changes ANTI JOIN staged USING (feed, cdc_start_lsn))
SELECT f.feed,
       (SELECT count(*) FROM changes c WHERE c.feed = f.feed) AS read_rows,
       count(cdc_operation) AS staged_rows,
       count(*) FILTER (cdc_operation = 2) AS inserts,
       count(*) FILTER (cdc_operation IN (3, 4)) AS updates,
       count(*) FILTER (cdc_operation = 1) AS deletes,
       count(DISTINCT cdc_start_lsn) AS consumed_lsns,
       '0x' || lower(hex(max(cdc_start_lsn))) AS last_lsn,
       (SELECT count(*) FROM unstaged u WHERE u.feed = f.feed) AS left_rows
FROM (VALUES ('customer_ct'), ('product_ct'), ('supplier_ct'), ('order_ct'), ('order_item_ct')) f(feed)
LEFT JOIN staged s ON s.feed = f.feed
GROUP BY f.feed
