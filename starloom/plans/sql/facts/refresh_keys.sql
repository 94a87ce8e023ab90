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
items AS (
    SELECT * FROM order_item_ct WHERE cdc_operation = 2
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_start_lsn, cdc_command_id) = 1
),
known AS (
    SELECT DISTINCT f.*, c.start_date AS customer_start, p.start_date AS product_start, s.start_date AS supplier_start,
           coalesce(c.id, o.customerid) AS customer_id, coalesce(p.id, i.productid) AS product_id,
           p.supplierid AS linked_seller, s.id AS linked_supplier,
           o.id IS NOT NULL AND ordered.datekey IS NOT DISTINCT FROM f.datekey AS has_time,
           has_time AND (i.id IS NOT NULL OR f.order_item_id IS NULL) AS has_inserts,
           CASE WHEN has_time THEN o.last_modified ELSE sold.day::TIMESTAMP END AS t
    FROM stored_fact f
    LEFT JOIN orders o ON o.id = f.order_id
    LEFT JOIN items i ON i.id = f.order_item_id
    LEFT JOIN calendar ordered ON ordered.day = o.last_modified::DATE
    LEFT JOIN calendar sold ON sold.datekey = f.datekey
    LEFT JOIN versions c ON c.dim = 'customer' AND c.dimkey = f.customerkey
    LEFT JOIN versions p ON p.dim = 'product' AND p.dimkey = f.productkey
    LEFT JOIN versions s ON s.dim = 'supplier' AND s.dimkey = f.supplierkey
),
with_customer AS (
    SELECT r.*, v.dimkey AS customer_found, v.start_date AS customer_found_start
    FROM known r
    LEFT JOIN versions v ON v.dim = 'customer' AND v.id = r.customer_id AND v.start_date <= r.t AND r.t < v.end_date
    QUALIFY row_number() OVER (PARTITION BY r.factkey, r.order_id ORDER BY v.start_date DESC, v.dimkey DESC) = 1
),
with_product AS (
    SELECT r.*, v.dimkey AS product_found, v.start_date AS product_found_start, v.supplierid AS found_seller
    FROM with_customer r
    LEFT JOIN versions v ON v.dim = 'product' AND v.id = r.product_id AND v.start_date <= r.t AND r.t < v.end_date
    QUALIFY row_number() OVER (PARTITION BY r.factkey, r.order_id ORDER BY v.start_date DESC, v.dimkey DESC) = 1
),
with_seller AS (
    SELECT *, has_inserts OR coalesce(product_found_start > product_start, product_found IS NOT NULL) AS product_moves,
           CASE WHEN product_moves THEN found_seller ELSE linked_seller END AS seller,
           has_inserts OR seller IS DISTINCT FROM linked_seller AS follows_product,
           CASE WHEN follows_product THEN seller ELSE coalesce(linked_supplier, seller) END AS supplier_id
    FROM with_product
),
lines AS (
    SELECT r.*, v.dimkey AS supplier_found, v.start_date AS supplier_found_start
    FROM with_seller r
    LEFT JOIN versions v ON v.dim = 'supplier' AND v.id = r.supplier_id AND v.start_date <= r.t AND r.t < v.end_date
    QUALIFY row_number() OVER (PARTITION BY r.factkey, r.order_id ORDER BY v.start_date DESC, v.dimkey DESC) = 1
),
keys AS (
    SELECT factkey, order_id, order_item_id, 'customer' AS dimension, customerkey AS old_key, customer_found AS new_key
    FROM lines WHERE has_time OR coalesce(customer_found_start > customer_start, customer_found IS NOT NULL)
    UNION ALL
    SELECT factkey, order_id, order_item_id, 'product', productkey, product_found FROM lines WHERE product_moves
    UNION ALL
    SELECT factkey, order_id, order_item_id, 'supplier', supplierkey, supplier_found
    FROM lines WHERE follows_product OR coalesce(supplier_found_start > supplier_start, supplier_found IS NOT NULL)
)
SELECT * FROM keys WHERE old_key IS DISTINCT FROM new_key
