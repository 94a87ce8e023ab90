WITH items AS (
    SELECT * FROM order_item_ct WHERE cdc_operation IN (1, 2, 4)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY cdc_start_lsn DESC, cdc_command_id DESC, cdc_operation DESC) = 1
)
SELECT id AS order_item_id, orderid AS order_id, productid AS product_id, unitprice AS unit_price,
       quantity, last_modified
FROM items WHERE cdc_operation <> 1
