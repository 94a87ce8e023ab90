WITH calendar AS (
    SELECT d AS midnight, strftime(d, '%Y%m%d') AS datekey
    FROM generate_series(DATE '2012-06-01', DATE '2030-12-30', INTERVAL 1 DAY) days(d)
),
orders AS (
    SELECT * FROM order_ct WHERE cdc_operation = 2
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_start_lsn, cdc_command_id) = 1
),
items AS (
    SELECT * FROM order_item_ct i
    WHERE cdc_operation = 2 AND NOT EXISTS (SELECT 1 FROM stored_fact WHERE order_item_id = i.id)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_start_lsn, cdc_command_id) = 1
),
headers AS (
    SELECT f.*, coalesce(o.last_modified, midnight) AS order_time
    FROM stored_fact f
    LEFT JOIN orders o ON o.id = f.order_id
    LEFT JOIN calendar c ON c.datekey = f.datekey
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY factkey) = 1
)
SELECT order_id, i.id AS order_item_id, order_number, i.unitprice AS unit_price, i.quantity,
       (i.quantity * i.unitprice::DECIMAL(23, 2))::DECIMAL(23, 2) AS amount, total_amount, datekey, customerkey,
       p.dimkey AS productkey, s.dimkey AS supplierkey
FROM items i
JOIN headers ON order_id = i.orderid
LEFT JOIN stored_dim_product p ON p.product_id = i.productid AND p.start_date <= order_time AND order_time < p.end_date
LEFT JOIN stored_dim_supplier s ON s.supplier_id = p.supplier_id
    AND s.start_date <= order_time AND order_time < s.end_date
QUALIFY row_number() OVER (
    PARTITION BY i.id ORDER BY p.start_date DESC, p.dimkey DESC, s.start_date DESC, s.dimkey DESC) = 1
