WITH changes AS (
    SELECT 'product' AS dim, COLUMNS('^cdc_'), id, last_modified AS start_date, supplierid FROM product_ct
    UNION SELECT 'customer', COLUMNS('^cdc_'), id, last_modified, NULL FROM customer_ct
    UNION SELECT 'supplier', COLUMNS('^cdc_'), id, last_modified, NULL FROM supplier_ct
),
changed AS (
    SELECT dim, id, start_date, supplierid FROM changes
    WHERE cdc_operation IN (2, 4) AND start_date < TIMESTAMP '2030-12-30'
    QUALIFY row_number() OVER (
        PARTITION BY dim, id, start_date
        ORDER BY cdc_start_lsn DESC, cdc_command_id DESC, cdc_operation DESC) = 1
),
versions AS (
    SELECT *, row_number() OVER (PARTITION BY dim ORDER BY id, start_date) AS dimkey,
           coalesce(lead(start_date) OVER history, TIMESTAMP '2030-12-30') AS end_date
    FROM changed
    WINDOW history AS (PARTITION BY dim, id ORDER BY start_date)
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
    FROM orders o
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
)
SELECT 'dim' || dim AS table_name, count(dimkey) AS row_count, count(dimkey) AS key_count,
       count(DISTINCT id) AS open_rows, 0::BIGINT AS unresolved_rows
FROM (VALUES ('customer'), ('product'), ('supplier')) dims(dim) LEFT JOIN versions USING (dim)
GROUP BY dim
UNION ALL SELECT 'dimdate', count(*), count(*), 0, 0 FROM calendar
UNION ALL
SELECT 'factorderitem', count(*), count(*), 0,
       count(*) FILTER (datekey IS NULL OR customerkey IS NULL OR productkey IS NULL OR supplierkey IS NULL)
FROM lines
