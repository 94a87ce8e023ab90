WITH changed AS (
    SELECT * FROM customer_ct WHERE cdc_operation IN (1, 2, 4)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY cdc_start_lsn DESC, cdc_command_id DESC, cdc_operation DESC) = 1
),
flagged AS (
    SELECT *, customer_id IN (SELECT id FROM changed WHERE cdc_operation = 1) AS erased
    FROM stored_dim_customer
)
SELECT * REPLACE (if(erased, NULL, first_name) AS first_name, if(erased, NULL, last_name) AS last_name,
                  if(erased, NULL, city) AS city, if(erased, NULL, phone) AS phone)
FROM flagged
