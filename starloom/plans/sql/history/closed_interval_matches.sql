WITH orders AS (
    SELECT * FROM order_ct WHERE cdc_operation = 2
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_start_lsn, cdc_command_id) = 1
),
starts AS (
    SELECT customer_id, start_date FROM stored_dim_customer
    UNION SELECT id, last_modified FROM customer_ct WHERE cdc_operation IN (2, 4)
),
versions AS (
    SELECT *, coalesce(lead(start_date) OVER history, TIMESTAMP '2030-12-30') AS end_date
    FROM starts WHERE start_date < TIMESTAMP '2030-12-30'
    WINDOW history AS (PARTITION BY customer_id ORDER BY start_date)
)
SELECT id AS order_id, customerid AS customer_id, last_modified AS order_time, start_date, end_date,
       count(start_date) OVER (PARTITION BY id) AS matches
FROM orders LEFT JOIN versions v ON v.customer_id = customerid AND last_modified BETWEEN start_date AND end_date
