WITH open_versions AS (
    SELECT * FROM stored_dim_customer WHERE end_date = TIMESTAMP '2030-12-30'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, dimkey DESC) = 1
),
gaining AS (
    SELECT id, firstname, lastname, city, country, phone FROM customer_snapshot
    EXCEPT SELECT customer_id, first_name, last_name, city, country, phone FROM open_versions
),
unchanged AS (SELECT id FROM customer_snapshot EXCEPT SELECT id FROM gaining)
SELECT * EXCLUDE (end_date),
       if(end_date = TIMESTAMP '2030-12-30' AND customer_id NOT IN (SELECT id FROM unchanged),
          greatest(TIMESTAMP '2025-01-08', start_date), end_date) AS end_date
FROM stored_dim_customer
UNION ALL
SELECT (SELECT coalesce(max(dimkey), 0) FROM stored_dim_customer) + row_number() OVER (ORDER BY id), *,
       TIMESTAMP '2025-01-08', TIMESTAMP '2030-12-30'
FROM gaining
