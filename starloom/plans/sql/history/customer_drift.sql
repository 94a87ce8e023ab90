WITH changed AS (
    SELECT * FROM customer_ct WHERE cdc_operation IN (1, 2, 4)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY cdc_start_lsn DESC, cdc_command_id DESC, cdc_operation DESC) = 1
),
stored AS (
    SELECT * FROM stored_dim_customer
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, dimkey DESC) = 1
),
implied AS (
    SELECT id, firstname, lastname, city, country, phone FROM changed WHERE cdc_operation <> 1
    UNION ALL
    SELECT customer_id, first_name, last_name, city, country, phone
    FROM stored WHERE customer_id NOT IN (SELECT id FROM changed)
),
compared AS (
    SELECT coalesce(i.id, s.id) AS customer_id,
           CASE WHEN i.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'extra' ELSE 'different' END AS drift,
           concat_ws(',',
               if(i.firstname IS DISTINCT FROM s.firstname, 'first_name', NULL),
               if(i.lastname IS DISTINCT FROM s.lastname, 'last_name', NULL),
               if(i.city IS DISTINCT FROM s.city, 'city', NULL),
               if(i.country IS DISTINCT FROM s.country, 'country', NULL),
               if(i.phone IS DISTINCT FROM s.phone, 'phone', NULL)) AS differing
    FROM implied i FULL JOIN customer_snapshot s ON s.id = i.id
)
SELECT customer_id, drift, if(drift = 'different', differing, NULL) AS changed_columns
FROM compared WHERE drift <> 'different' OR differing <> ''
