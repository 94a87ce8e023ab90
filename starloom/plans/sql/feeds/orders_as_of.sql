WITH instants(as_of) AS (VALUES (TIMESTAMP '2024-09-01'), (TIMESTAMP '2024-11-01'), (TIMESTAMP '2025-01-01')),
orders AS (
    SELECT * FROM instants JOIN order_ct ON cdc_commit_time < as_of WHERE cdc_operation IN (1, 2, 4)
    QUALIFY cdc_operation <> 1 AND row_number() OVER (
        PARTITION BY as_of, id ORDER BY cdc_start_lsn DESC, cdc_command_id DESC, cdc_operation DESC) = 1
),
items AS (
    SELECT * FROM instants JOIN order_item_ct ON cdc_commit_time < as_of WHERE cdc_operation IN (1, 2, 4)
    QUALIFY cdc_operation <> 1 AND row_number() OVER (
        PARTITION BY as_of, id ORDER BY cdc_start_lsn DESC, cdc_command_id DESC, cdc_operation DESC) = 1
)
SELECT o.as_of, o.id AS order_id, o.customerid AS customer_id, o.totalamount AS total_amount,
       count(i.id) AS item_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(quantity * unitprice::DECIMAL(23, 2)), 0)::DECIMAL(38, 2) AS item_total
FROM orders o LEFT JOIN items i ON i.as_of = o.as_of AND i.orderid = o.id
GROUP BY ALL
