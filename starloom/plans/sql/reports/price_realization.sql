WITH versions AS (
    SELECT dimkey AS productkey, product_id, start_date, unit_price AS list_price,
           (unit_price - lag(unit_price) OVER history)::DECIMAL(18, 2) AS price_change
    FROM stored_dim_product
    WINDOW history AS (PARTITION BY product_id ORDER BY start_date, dimkey)
),
sold AS (
    SELECT v.*, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(quantity * unit_price::DECIMAL(23, 2)), 0)::DECIMAL(38, 2) AS paid_amount,
           count(*) FILTER (unit_price < list_price) AS discounted_rows
    FROM versions v
    LEFT JOIN stored_fact f ON f.productkey = v.productkey AND quantity > 0 AND unit_price IS NOT NULL
    GROUP BY ALL
)
SELECT *, units * list_price::DECIMAL(38, 2) - paid_amount AS discount_amount FROM sold
