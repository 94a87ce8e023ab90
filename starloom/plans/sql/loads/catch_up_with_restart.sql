WITH batches(batch, since, until) AS (
    VALUES (1, TIMESTAMP '-infinity', TIMESTAMP '2024-09-01'),
           (2, TIMESTAMP '2024-09-01', TIMESTAMP '2024-11-01'),
           (3, TIMESTAMP '2024-11-01', TIMESTAMP 'infinity')
),
changes AS (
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
added AS (
    SELECT batch AS added_in, dim, id, start_date, supplierid
    FROM changes JOIN batches ON since <= cdc_commit_time AND cdc_commit_time < until
    ANTI JOIN stored USING (dim, id, start_date)
    WHERE cdc_operation IN (2, 4) AND start_date < TIMESTAMP '2030-12-30'
    QUALIFY row_number() OVER (
        PARTITION BY dim, id, start_date
        ORDER BY batch, cdc_start_lsn DESC, cdc_command_id DESC, cdc_operation DESC) = 1
),
versions AS (
    SELECT batch, dim, dimkey, id, supplierid, start_date,
           CASE WHEN max(added_in) OVER (PARTITION BY batch, dim, id) > 0
                THEN coalesce(lead(start_date) OVER history, TIMESTAMP '2030-12-30')
                ELSE end_date END AS end_date
    FROM (SELECT 0 AS added_in, * FROM stored UNION ALL BY NAME SELECT * FROM added)
    JOIN batches ON added_in <= batch
    WINDOW history AS (PARTITION BY batch, dim, id ORDER BY start_date, dimkey)
),
calendar AS (
    SELECT d::DATE AS day, strftime(d, '%Y%m%d') AS datekey
    FROM generate_series(DATE '2012-06-01', DATE '2030-12-30', INTERVAL 1 DAY) days(d)
),
orders AS (
    SELECT * FROM order_ct JOIN batches ON since <= cdc_commit_time AND cdc_commit_time < until
    WHERE cdc_operation = 2 AND id NOT IN (SELECT order_id FROM stored_fact)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch, cdc_start_lsn, cdc_command_id) = 1
),
items AS (
    SELECT * FROM order_item_ct JOIN batches ON since <= cdc_commit_time AND cdc_commit_time < until
    WHERE cdc_operation = 2
    QUALIFY row_number() OVER (PARTITION BY batch, id ORDER BY cdc_start_lsn, cdc_command_id) = 1
),
lines AS (
    SELECT o.batch, o.id AS order_id, i.id AS order_item_id,
           (i.quantity * i.unitprice::DECIMAL(23, 2))::DECIMAL(23, 2) AS amount, datekey,
           c.start_date AS customer_start, p.start_date AS product_start, s.start_date AS supplier_start
    FROM orders o
    LEFT JOIN items i ON i.orderid = o.id AND i.batch = o.batch
    LEFT JOIN versions c ON c.dim = 'customer' AND c.id = o.customerid AND c.batch = o.batch
        AND c.start_date <= o.last_modified AND o.last_modified < c.end_date
    LEFT JOIN versions p ON p.dim = 'product' AND p.id = i.productid AND p.batch = o.batch
        AND p.start_date <= o.last_modified AND o.last_modified < p.end_date
    LEFT JOIN versions s ON s.dim = 'supplier' AND s.id = p.supplierid AND s.batch = o.batch
        AND s.start_date <= o.last_modified AND o.last_modified < s.end_date
    LEFT JOIN calendar ON day = o.last_modified::DATE
    QUALIFY row_number() OVER (
        PARTITION BY o.id, i.id
        ORDER BY c.start_date DESC, c.dimkey DESC, p.start_date DESC, p.dimkey DESC,
                 s.start_date DESC, s.dimkey DESC) = 1
)
SELECT * FROM lines
