WITH versions AS (
    SELECT 'customer' AS dimension, customer_id AS business_id, dimkey, start_date, end_date
    FROM stored_dim_customer
    UNION ALL SELECT 'product', product_id, dimkey, start_date, end_date FROM stored_dim_product
    UNION ALL SELECT 'supplier', supplier_id, dimkey, start_date, end_date FROM stored_dim_supplier
),
chained AS (
    SELECT *, end_date = TIMESTAMP '2030-12-30' AS is_open, lead(start_date) OVER history AS next_start
    FROM versions
    WINDOW history AS (PARTITION BY dimension, business_id ORDER BY start_date, dimkey)
),
judged AS (
    SELECT dimension, business_id, dimkey, unnest([
        if(end_date <= start_date, 'empty', NULL),
        if(next_start = start_date, 'same_start', NULL),
        if(end_date > next_start, 'overlap', NULL),
        if(end_date < next_start, 'gap', NULL),
        if(is_open AND next_start IS NOT NULL, 'extra_open', NULL),
        if(NOT is_open AND next_start IS NULL, 'last_closed', NULL)]) AS fault
    FROM chained
)
SELECT * FROM judged WHERE fault IS NOT NULL
