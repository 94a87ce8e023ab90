WITH stored AS (
    SELECT 'product' AS dim, dimkey, product_id AS id, start_date, end_date, supplier_id AS supplierid
    FROM stored_dim_product
    UNION ALL SELECT 'customer', dimkey, customer_id, start_date, end_date, NULL FROM stored_dim_customer
    UNION ALL SELECT 'supplier', dimkey, supplier_id, start_date, end_date, NULL FROM stored_dim_supplier
),
calendar AS (
    SELECT d::DATE AS day, strftime(d, '%Y%m%d') AS datekey
    FROM generate_series(DATE '2012-06-01', DATE '2030-12-30', INTERVAL 1 DAY) days(d)
),
orders AS (SELECT DISTINCT * FROM order_ct WHERE cdc_operation = 2),
items AS (SELECT DISTINCT * FROM order_item_ct WHERE cdc_operation = 2)
SELECT o.id AS order_id, i.id AS order_item_id, o.cdc_commit_time AS commit_time,
       (i.quantity * i.unitprice::DECIMAL(23, 2))::DECIMAL(23, 2) AS amount, datekey,
       c.dimkey AS customerkey, p.dimkey AS productkey, s.dimkey AS supplierkey
FROM orders o
JOIN items i ON i.orderid = o.id AND i.cdc_start_lsn = o.cdc_start_lsn
LEFT JOIN stored c ON c.dim = 'customer' AND c.id = o.customerid
    AND c.start_date <= o.last_modified AND o.last_modified < c.end_date
LEFT JOIN stored p ON p.dim = 'product' AND p.id = i.productid
    AND p.start_date <= o.last_modified AND o.last_modified < p.end_date
LEFT JOIN stored s ON s.dim = 'supplier' AND s.id = p.supplierid
    AND s.start_date <= o.last_modified AND o.last_modified < s.end_date
LEFT JOIN calendar ON day = o.last_modified::DATE
QUALIFY row_number() OVER (
    PARTITION BY o.cdc_start_lsn, o.cdc_command_id, i.cdc_command_id
    ORDER BY c.start_date DESC, c.dimkey DESC, p.start_date DESC, p.dimkey DESC,
             s.start_date DESC, s.dimkey DESC) = 1
