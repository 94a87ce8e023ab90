SELECT as_of, product_id, dimkey, supplier_id, unit_price, is_discontinued,
       count(*) OVER held AS versions_in_force
FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-08-01', INTERVAL 1 MONTH) months(as_of)
JOIN stored_dim_product ON start_date <= as_of AND as_of < end_date
WINDOW held AS (PARTITION BY as_of, product_id)
QUALIFY row_number() OVER (held ORDER BY start_date DESC, dimkey DESC) = 1
