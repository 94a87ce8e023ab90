WITH calendar AS (
    SELECT d::DATE AS day, strftime(d, '%Y%m%d') AS datekey
    FROM generate_series(DATE '2012-06-01', DATE '2030-12-30', INTERVAL 1 DAY) days(d)
),
uses AS (
    SELECT 'customer' AS dimension, datekey, customerkey AS used, dimkey, start_date, end_date
    FROM stored_fact LEFT JOIN stored_dim_customer ON dimkey = customerkey
    UNION ALL
    SELECT 'product' AS dimension, datekey, productkey AS used, dimkey, start_date, end_date
    FROM stored_fact LEFT JOIN stored_dim_product ON dimkey = productkey
    UNION ALL
    SELECT 'supplier' AS dimension, datekey, supplierkey AS used, dimkey, start_date, end_date
    FROM stored_fact LEFT JOIN stored_dim_supplier ON dimkey = supplierkey
)
SELECT dimension, datekey, count(*) AS fact_rows,
       count(*) FILTER (used IS NULL) AS null_keys,
       count(*) FILTER (used IS NOT NULL AND dimkey IS NULL) AS unmatched_keys,
       count(*) FILTER (day < start_date::DATE OR day > end_date::DATE) AS wrong_period
FROM uses LEFT JOIN calendar USING (datekey)
GROUP BY ALL
