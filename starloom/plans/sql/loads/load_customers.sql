WITH changed AS (
    SELECT id AS customer_id, firstname AS first_name, lastname AS last_name, city, country, phone,
           last_modified AS start_date
    FROM customer_ct
    WHERE cdc_operation IN (2, 4) AND last_modified < TIMESTAMP '2030-12-30'
    QUALIFY row_number() OVER (
        PARTITION BY id, last_modified ORDER BY cdc_start_lsn DESC, cdc_command_id DESC, cdc_operation DESC) = 1
),
added AS (
    SELECT (SELECT coalesce(max(dimkey), 0) FROM stored_dim_customer)
           + row_number() OVER (ORDER BY customer_id, start_date) AS dimkey, *
    FROM changed ANTI JOIN stored_dim_customer USING (customer_id, start_date)
)
SELECT * EXCLUDE (end_date),
       CASE WHEN customer_id IN (SELECT customer_id FROM added)
            THEN coalesce(lead(start_date) OVER history, TIMESTAMP '2030-12-30')
            ELSE end_date END AS end_date
FROM (SELECT * FROM stored_dim_customer UNION ALL BY NAME SELECT * FROM added)
WINDOW history AS (PARTITION BY customer_id ORDER BY start_date, dimkey)
