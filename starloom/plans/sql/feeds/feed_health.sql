WITH changes AS (
    SELECT 'customer_ct' AS feed, COLUMNS('^cdc_'), id, last_modified FROM customer_ct
    UNION ALL SELECT 'product_ct', COLUMNS('^cdc_'), id, last_modified FROM product_ct
    UNION ALL SELECT 'supplier_ct', COLUMNS('^cdc_'), id, last_modified FROM supplier_ct
    UNION ALL SELECT 'order_ct', COLUMNS('^cdc_'), id, last_modified FROM order_ct
    UNION ALL SELECT 'order_item_ct', COLUMNS('^cdc_'), id, last_modified FROM order_item_ct
),
distinct_changes AS (SELECT *, cdc_operation IN (2, 4) AS upsert, count(*) AS copies FROM changes GROUP BY ALL),
chained AS (
    SELECT *, max(last_modified) FILTER (upsert) OVER (
        PARTITION BY feed, id ORDER BY cdc_start_lsn, cdc_command_id, cdc_operation) AS latest
    FROM distinct_changes
)
SELECT feed, cdc_commit_time::DATE AS commit_day, count(*) AS change_rows, sum(copies - 1)::BIGINT AS repeats,
       count(*) FILTER (cdc_operation = 1) AS deletes,
       count(*) FILTER (upsert) AS upserts,
       count(*) FILTER (upsert AND last_modified IS NULL) AS null_times,
       count(*) FILTER (upsert AND cdc_commit_time > last_modified + INTERVAL 24 HOUR) AS late_rows,
       count(*) FILTER (upsert AND last_modified < latest) AS backdated_rows
FROM chained GROUP BY ALL
