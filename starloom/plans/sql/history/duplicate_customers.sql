WITH RECURSIVE records AS (
    SELECT customer_id, first_name, last_name, city, phone FROM stored_dim_customer
    UNION SELECT id, firstname, lastname, city, phone FROM customer_ct WHERE cdc_operation IN (2, 4)
),
cleaned AS (
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
           nullif(lower(trim(COLUMNS(['first_name', 'last_name', 'city']), ' ')), '')
    FROM records
),
links AS (
    SELECT a.customer_id AS here, b.customer_id AS there FROM cleaned a JOIN cleaned b USING (digits)
    WHERE length(digits) >= 7 AND digits <> repeat(digits[1], length(digits))
    UNION
    SELECT a.customer_id, b.customer_id FROM cleaned a JOIN cleaned b USING (first_name, last_name, city)
),
reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM records
    UNION SELECT there, origin FROM reached JOIN links ON here = customer_id WHERE origin < there
)
SELECT customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY customer_id
