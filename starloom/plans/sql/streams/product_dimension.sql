WITH batches(batch, since, until) AS (
    VALUES (1, TIMESTAMP '-infinity', TIMESTAMP '2024-09-01'),
           (2, TIMESTAMP '2024-09-01', TIMESTAMP '2024-11-01'),
           (3, TIMESTAMP '2024-11-01', TIMESTAMP 'infinity')
),
versions AS (
    SELECT id AS product_id, productname AS product_name, supplierid AS supplier_id,
           unitprice AS unit_price, package, isdiscontinued AS is_discontinued, last_modified AS start_date,
           min(batch) OVER same_start AS first_batch
    FROM product_ct JOIN batches ON since <= cdc_commit_time AND cdc_commit_time < until
    WHERE cdc_operation IN (2, 4) AND last_modified < TIMESTAMP '2030-12-30'
    WINDOW same_start AS (PARTITION BY id, last_modified)
    QUALIFY row_number() OVER (
        same_start ORDER BY cdc_start_lsn DESC, cdc_command_id DESC, cdc_operation DESC) = 1
)
SELECT row_number() OVER (ORDER BY first_batch, product_id, start_date) AS dimkey, * EXCLUDE (first_batch),
       coalesce(lead(start_date) OVER history, TIMESTAMP '2030-12-30') AS end_date
FROM versions
WINDOW history AS (PARTITION BY product_id ORDER BY start_date)
