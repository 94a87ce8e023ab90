WITH orders AS (
    SELECT * FROM order_ct WHERE cdc_operation = 2
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_start_lsn, cdc_command_id) = 1
),
items AS (
    SELECT * FROM order_item_ct WHERE cdc_operation = 2
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_start_lsn, cdc_command_id) = 1
),
per_order AS (
    SELECT o.id, o.cdc_commit_time::DATE AS batch_day, o.totalamount,
           count(i.id) AS lines, sum(quantity * unitprice::DECIMAL(23, 2)) AS amount
    FROM orders o LEFT JOIN items i ON i.orderid = o.id AND i.cdc_commit_time::DATE = o.cdc_commit_time::DATE
    GROUP BY ALL
)
SELECT batch_day, count(*) AS orders, coalesce(sum(totalamount), 0)::DECIMAL(38, 2) AS order_total,
       sum(lines)::BIGINT AS item_count, coalesce(sum(amount), 0)::DECIMAL(38, 2) AS item_total,
       order_total - item_total AS difference, difference = 0 AS balanced
FROM per_order GROUP BY batch_day
