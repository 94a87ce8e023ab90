WITH changed AS (
    SELECT id AS product_id, productname AS product_name, supplierid AS supplier_id,
           unitprice AS unit_price, package, isdiscontinued AS is_discontinued,
           last_modified AS start_date
    FROM product_ct
    WHERE cdc_operation IN (2, 4) AND last_modified < TIMESTAMP '2030-12-30'
    QUALIFY row_number() OVER (
        PARTITION BY id, last_modified ORDER BY cdc_start_lsn DESC, cdc_command_id DESC, cdc_operation DESC) = 1
),
added AS (
    SELECT (SELECT coalesce(max(dimkey), 0) FROM stored_dim_product)
           + row_number() OVER (ORDER BY product_id, start_date) AS dimkey, *
    FROM changed ANTI JOIN stored_dim_product USING (product_id, start_date)
)
SELECT * EXCLUDE (end_date),
       CASE WHEN product_id IN (SELECT product_id FROM added)
            THEN coalesce(lead(start_date) OVER history, TIMESTAMP '2030-12-30')
            ELSE end_date END AS end_date
FROM (SELECT * FROM stored_dim_product UNION ALL BY NAME SELECT * FROM added)
WINDOW history AS (PARTITION BY product_id ORDER BY start_date, dimkey)
