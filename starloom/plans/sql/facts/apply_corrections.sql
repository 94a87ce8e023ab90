WITH changed_orders AS (
    SELECT * FROM order_ct WHERE cdc_operation IN (1, 2, 4)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY cdc_start_lsn DESC, cdc_command_id DESC, cdc_operation DESC) = 1
),
changed_items AS (
    SELECT * FROM order_item_ct WHERE cdc_operation IN (1, 2, 4)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY cdc_start_lsn DESC, cdc_command_id DESC, cdc_operation DESC) = 1
),
stored_orders AS (
    SELECT * FROM stored_fact QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY factkey) = 1
),
stored_items AS (
    SELECT * FROM stored_fact WHERE order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY factkey, order_id) = 1
),
orders AS (
    SELECT order_id, total_amount FROM stored_orders WHERE order_id NOT IN (SELECT id FROM changed_orders)
    UNION ALL SELECT id, totalamount FROM changed_orders WHERE cdc_operation <> 1
),
items AS (
    SELECT order_item_id, order_id, unit_price, quantity
    FROM stored_items WHERE order_item_id NOT IN (SELECT id FROM changed_items)
    UNION ALL SELECT id, orderid, unitprice, quantity FROM changed_items WHERE cdc_operation <> 1
)
SELECT i.*, (i.quantity * i.unit_price::DECIMAL(23, 2))::DECIMAL(23, 2) AS amount, o.total_amount,
       s.factkey AS stored_factkey
FROM items i JOIN orders o USING (order_id) LEFT JOIN stored_items s USING (order_item_id)
