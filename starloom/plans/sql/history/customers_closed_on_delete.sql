WITH events AS (
    SELECT * EXCLUDE (end_date), false AS ends FROM stored_dim_customer
    UNION ALL BY NAME
    SELECT id AS customer_id, firstname AS first_name, lastname AS last_name, city, country, phone,
           if(cdc_operation = 1, cdc_commit_time, last_modified) AS start_date, cdc_operation = 1 AS ends,
           cdc_start_lsn, cdc_command_id, cdc_operation
    FROM customer_ct WHERE cdc_operation IN (1, 2, 4)
),
counting AS (
    SELECT * FROM events WHERE start_date < TIMESTAMP '2030-12-30'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, start_date
        ORDER BY dimkey DESC NULLS LAST, cdc_start_lsn DESC, cdc_command_id DESC, cdc_operation DESC) = 1
)
SELECT customer_id, first_name, last_name, city, country, phone, start_date,
       coalesce(lead(start_date) OVER history, TIMESTAMP '2030-12-30') AS end_date,
       coalesce(lead(ends) OVER history, false) AS closed_by_delete
FROM counting
WINDOW history AS (PARTITION BY customer_id ORDER BY start_date)
QUALIFY NOT ends
