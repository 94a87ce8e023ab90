WITH moments AS (
    SELECT product_id, start_date AS moment FROM stored_dim_product
    UNION SELECT product_id, end_date FROM stored_dim_product
),
in_force AS (
    SELECT m.product_id, moment, dimkey, start_date
    FROM moments m
    LEFT JOIN stored_dim_product v ON v.product_id = m.product_id AND start_date <= moment AND moment < end_date
    QUALIFY row_number() OVER (PARTITION BY m.product_id, moment ORDER BY start_date DESC, dimkey DESC) = 1
),
handovers AS (
    SELECT * FROM in_force
    QUALIFY dimkey IS DISTINCT FROM lag(dimkey) OVER (PARTITION BY product_id ORDER BY moment)
)
SELECT product_id, dimkey, start_date, moment AS valid_from,
       lead(moment) OVER (PARTITION BY product_id ORDER BY moment) AS valid_to
FROM handovers
QUALIFY dimkey IS NOT NULL
