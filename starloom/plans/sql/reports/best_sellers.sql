WITH calendar AS (
    SELECT d::DATE AS day, strftime(d, '%Y%m%d') AS datekey
    FROM generate_series(DATE '2012-06-01', DATE '2030-12-30', INTERVAL 1 DAY) days(d)
),
latest AS (
    SELECT * FROM stored_dim_product
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY start_date DESC, dimkey DESC) = 1
),
totals AS (
    SELECT year(day) || '-' || quarter(day) AS quarter, country, product_id,
           coalesce(sum(amount), 0)::DECIMAL(38, 2) AS amount, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM stored_fact
    JOIN calendar USING (datekey)
    JOIN stored_dim_customer c ON c.dimkey = customerkey
    JOIN stored_dim_product p ON p.dimkey = productkey
    GROUP BY ALL
)
SELECT quarter, country,
       row_number() OVER (PARTITION BY quarter, country ORDER BY amount DESC, product_id)::INT AS place,
       product_id, product_name, amount, units
FROM totals JOIN latest USING (product_id)
QUALIFY place <= 5
