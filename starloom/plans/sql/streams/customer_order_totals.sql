WITH orders AS (
    SELECT * FROM order_ct WHERE cdc_operation IN (1, 2, 4)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY cdc_start_lsn DESC, cdc_command_id DESC, cdc_operation DESC) = 1
)
SELECT customerid AS customer_id, count(*) AS live_orders,
       coalesce(sum(totalamount), 0)::DECIMAL(38, 2) AS live_amount
FROM orders WHERE cdc_operation <> 1
GROUP BY customerid
