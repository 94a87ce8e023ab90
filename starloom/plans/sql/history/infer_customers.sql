WITH orders AS (
    SELECT * FROM order_ct WHERE cdc_operation = 2
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_start_lsn, cdc_command_id) = 1
),
starts AS (
    SELECT customer_id, start_date FROM stored_dim_customer
    UNION SELECT id, last_modified FROM customer_ct WHERE cdc_operation IN (2, 4)
    UNION SELECT customerid, TIMESTAMP '2030-12-30' FROM orders
),
first_starts AS (SELECT customer_id, min(start_date) AS first_start FROM starts GROUP BY customer_id)
SELECT (SELECT coalesce(max(dimkey), 0) FROM stored_dim_customer)
       + row_number() OVER (ORDER BY customer_id) AS dimkey,
       customer_id, min(last_modified) AS start_date, first_start AS end_date, count(*) AS early_orders
FROM orders JOIN first_starts ON customer_id = customerid AND last_modified < first_start
GROUP BY customer_id, first_start
