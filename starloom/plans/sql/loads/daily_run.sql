WITH changes AS (
    SELECT 'product' AS dim, COLUMNS('^cdc_'), id, last_modified AS start_date, supplierid, NULL AS country
    FROM product_ct
    UNION SELECT 'customer', COLUMNS('^cdc_'), id, last_modified, NULL, country FROM customer_ct
    UNION SELECT 'supplier', COLUMNS('^cdc_'), id, last_modified, NULL, country FROM supplier_ct
),
staged AS (
    SELECT * FROM changes
    WINDOW txn AS (PARTITION BY dim, cdc_start_lsn)
    QUALIFY cdc_operation NOT IN (3, 4)
         OR (cdc_operation = max(cdc_operation) OVER txn AND cdc_command_id = max(cdc_command_id) OVER txn)
),
stored AS (
    SELECT 'product' AS dim, dimkey, product_id AS id, start_date, end_date, supplier_id AS supplierid,
           NULL AS country
    FROM stored_dim_product
    UNION ALL SELECT 'customer', dimkey, customer_id, start_date, end_date, NULL, country
    FROM stored_dim_customer
    UNION ALL SELECT 'supplier', dimkey, supplier_id, start_date, end_date, NULL, country
    FROM stored_dim_supplier
),
changed AS (
    SELECT dim, id, start_date, supplierid, country FROM staged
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
    SELECT dim, dimkey, id, supplierid, country, start_date,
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
lines AS (
    SELECT o.id AS order_id, i.id AS order_item_id, o.ordernumber AS order_number, i.unitprice AS unit_price,
           i.quantity, (i.quantity * i.unitprice::DECIMAL(23, 2))::DECIMAL(23, 2) AS amount,
           o.totalamount AS total_amount, datekey,
           c.dimkey AS customerkey, p.dimkey AS productkey, s.dimkey AS supplierkey,
           c.start_date AS customer_start, p.start_date AS product_start, s.start_date AS supplier_start
    FROM (SELECT * FROM orders WHERE id NOT IN (SELECT order_id FROM stored_fact)) o
    LEFT JOIN items i ON i.orderid = o.id
    LEFT JOIN versions c ON c.dim = 'customer' AND c.id = o.customerid
        AND c.start_date <= o.last_modified AND o.last_modified < c.end_date
    LEFT JOIN versions p ON p.dim = 'product' AND p.id = i.productid
        AND p.start_date <= o.last_modified AND o.last_modified < p.end_date
    LEFT JOIN versions s ON s.dim = 'supplier' AND s.id = p.supplierid
        AND s.start_date <= o.last_modified AND o.last_modified < s.end_date
    LEFT JOIN calendar ON day = o.last_modified::DATE
    QUALIFY row_number() OVER (
        PARTITION BY o.id, i.id
        ORDER BY c.start_date DESC, c.dimkey DESC, p.start_date DESC, p.dimkey DESC,
                 s.start_date DESC, s.dimkey DESC) = 1
),
fact AS (
    SELECT datekey, customerkey, supplierkey, amount, false AS is_new FROM stored_fact
    UNION ALL SELECT datekey, customerkey, supplierkey, amount, true FROM lines
)
SELECT datekey, c.country AS customer_country, s.country AS supplier_country,
       count(*) AS fact_rows, count(*) FILTER (is_new) AS new_rows,
       coalesce(sum(amount), 0)::DECIMAL(38, 2) AS amount
FROM fact
LEFT JOIN versions c ON c.dim = 'customer' AND c.dimkey = customerkey
LEFT JOIN versions s ON s.dim = 'supplier' AND s.dimkey = supplierkey
GROUP BY ALL
