WITH changes AS (
    SELECT 'product' AS dim, COLUMNS('^cdc_'), id, last_modified AS start_date, supplierid FROM product_ct
    UNION SELECT 'customer', COLUMNS('^cdc_'), id, last_modified, NULL FROM customer_ct
    UNION SELECT 'supplier', COLUMNS('^cdc_'), id, last_modified, NULL FROM supplier_ct
),
stored AS (
    SELECT 'product' AS dim, dimkey, product_id AS id, start_date, end_date, supplier_id AS supplierid
    FROM stored_dim_product
    UNION ALL SELECT 'customer', dimkey, customer_id, start_date, end_date, NULL FROM stored_dim_customer
    UNION ALL SELECT 'supplier', dimkey, supplier_id, start_date, end_date, NULL FROM stored_dim_supplier
),
changed AS (
    SELECT dim, id, start_date, supplierid FROM changes
    WHERE cdc_operation IN (2, 4) AND start_date < TIMESTAMP '2030-12-30'
    QUALIFY row_number() OVER (
        PARTITION BY dim, id, start_date
        ORDER BY cdc_start_lsn DESC, cdc_command_id DESC, cdc_operation DESC) = 1
),
added AS (
    SELECT *, (SELECT coalesce(max(dimkey), 0) FROM stored s WHERE s.dim = changed.dim)
              + row_number() OVER (PARTITION BY dim ORDER BY id, start_date) AS dimkey
    FROM changed ANTI JOIN stored USING (dim, id, start_date)
),
versions AS (
    SELECT dim, dimkey, id, supplierid, start_date,
           CASE WHEN bool_or(end_date IS NULL) OVER (PARTITION BY dim, id)
                THEN coalesce(lead(start_date) OVER history, TIMESTAMP '2030-12-30')
                ELSE end_date END AS end_date
    FROM (SELECT * FROM stored UNION ALL BY NAME SELECT * FROM added)
    WINDOW history AS (PARTITION BY dim, id ORDER BY start_date, dimkey)
),
calendar AS (
    SELECT d::DATE AS day, strftime(d, '%Y%m%d') AS datekey
    FROM generate_series(DATE '2012-06-01', DATE '2030-12-30', INTERVAL 1 DAY) days(d)
),
orders AS (
    SELECT * FROM order_ct WHERE cdc_operation = 2
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_start_lsn, cdc_command_id) = 1
),
changed_orders AS (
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
live_orders AS (
    SELECT coalesce(c.id, s.order_id) AS order_id,
           CASE WHEN c.id IS NULL THEN s.order_number ELSE c.ordernumber END AS order_number,
           CASE WHEN c.id IS NULL THEN s.total_amount ELSE c.totalamount END AS total_amount,
           CASE WHEN s.order_id IS NULL THEN ordered.datekey ELSE s.datekey END AS datekey,
           CASE WHEN o.id IS NULL THEN sold.day::TIMESTAMP ELSE o.last_modified END AS t,
           c.customerid, s.customerkey, coalesce(c.id IS NULL OR v.id = c.customerid, false) AS customer_stays
    FROM stored_orders s FULL JOIN changed_orders c ON c.id = s.order_id
    LEFT JOIN orders o ON o.id = c.id
    LEFT JOIN calendar ordered ON ordered.day = o.last_modified::DATE
    LEFT JOIN calendar sold ON sold.datekey = s.datekey
    LEFT JOIN versions v ON v.dim = 'customer' AND v.dimkey = s.customerkey
    WHERE c.cdc_operation IS DISTINCT FROM 1
),
live_items AS (
    SELECT coalesce(c.id, s.order_item_id) AS order_item_id, s.factkey AS item_factkey,
           CASE WHEN c.id IS NULL THEN s.order_id ELSE c.orderid END AS order_id,
           CASE WHEN c.id IS NULL THEN s.unit_price ELSE c.unitprice END AS unit_price,
           CASE WHEN c.id IS NULL THEN s.quantity ELSE c.quantity END AS quantity,
           c.productid, s.productkey, s.supplierkey, coalesce(c.id IS NULL OR v.id = c.productid, false) AS product_stays
    FROM stored_items s FULL JOIN changed_items c ON c.id = s.order_item_id
    LEFT JOIN versions v ON v.dim = 'product' AND v.dimkey = s.productkey
    WHERE c.cdc_operation IS DISTINCT FROM 1
),
with_customer AS (
    SELECT r.*, v.dimkey AS customer_found, v.start_date AS customer_found_start
    FROM live_orders r
    LEFT JOIN versions v ON v.dim = 'customer' AND v.id = r.customerid AND v.start_date <= r.t AND r.t < v.end_date
    QUALIFY row_number() OVER (PARTITION BY r.order_id ORDER BY v.start_date DESC, v.dimkey DESC) = 1
),
with_items AS (SELECT * FROM with_customer LEFT JOIN live_items USING (order_id)),
with_product AS (
    SELECT r.*, v.dimkey AS product_found, v.start_date AS product_found_start, v.supplierid AS found_seller
    FROM with_items r
    LEFT JOIN versions v ON v.dim = 'product' AND v.id = r.productid AND v.start_date <= r.t AND r.t < v.end_date
    QUALIFY row_number() OVER (PARTITION BY r.order_id, r.order_item_id ORDER BY v.start_date DESC, v.dimkey DESC) = 1
),
with_supplier AS (
    SELECT r.*, v.dimkey AS supplier_found, v.start_date AS supplier_found_start
    FROM with_product r
    LEFT JOIN versions v ON v.dim = 'supplier' AND v.id = r.found_seller AND v.start_date <= r.t AND r.t < v.end_date
    QUALIFY row_number() OVER (PARTITION BY r.order_id, r.order_item_id ORDER BY v.start_date DESC, v.dimkey DESC) = 1
),
without_item AS (SELECT order_id, min(factkey) AS order_factkey FROM stored_fact WHERE order_item_id IS NULL GROUP BY ALL),
lines AS (
    SELECT CASE WHEN order_item_id IS NULL THEN order_factkey ELSE item_factkey END AS kept_factkey,
           order_id, order_item_id, order_number, unit_price, quantity,
           (quantity * unit_price::DECIMAL(23, 2))::DECIMAL(23, 2) AS amount, total_amount, datekey,
           CASE WHEN customer_stays THEN customerkey ELSE customer_found END AS customerkey,
           CASE WHEN product_stays THEN productkey ELSE product_found END AS productkey,
           CASE WHEN product_stays THEN supplierkey ELSE supplier_found END AS supplierkey
    FROM with_supplier LEFT JOIN without_item USING (order_id)
)
SELECT lines.*, c.start_date AS customer_start, p.start_date AS product_start, s.start_date AS supplier_start
FROM lines
LEFT JOIN versions c ON c.dim = 'customer' AND c.dimkey = customerkey
LEFT JOIN versions p ON p.dim = 'product' AND p.dimkey = productkey
LEFT JOIN versions s ON s.dim = 'supplier' AND s.dimkey = supplierkey
