WITH calendar AS (
    SELECT d::DATE AS day, strftime(d, '%Y%m%d') AS datekey
    FROM generate_series(DATE '2012-06-01', DATE '2030-12-30', INTERVAL 1 DAY) days(d)
),
added AS (
    SELECT * FROM product_ct ANTI JOIN stored_dim_product ON product_id = id AND start_date = last_modified
    WHERE cdc_operation IN (2, 4)
    QUALIFY row_number() OVER (
        PARTITION BY id, last_modified ORDER BY cdc_start_lsn DESC, cdc_command_id DESC, cdc_operation DESC) = 1
),
sales AS MATERIALIZED (
    SELECT factkey, order_id, order_item_id, product_id, start_date, day
    FROM stored_fact JOIN calendar USING (datekey) JOIN stored_dim_product ON dimkey = productkey
)
SELECT factkey, order_id, order_item_id, product_id, start_date AS old_start,
       last_modified AS new_start, supplierid AS new_supplier_id
FROM sales
JOIN added ON id = product_id AND start_date < last_modified AND last_modified <= day::TIMESTAMP
QUALIFY row_number() OVER (PARTITION BY factkey, order_id ORDER BY last_modified DESC) = 1
