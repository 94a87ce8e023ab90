WITH images AS (
    SELECT DISTINCT *, if(cdc_operation IN (2, 4), 1, -1)::BIGINT AS sign
    FROM order_item_ct WHERE cdc_operation BETWEEN 1 AND 4
)
SELECT productid AS product_id,
       sum(sign)::BIGINT AS net_lines, coalesce(sum(sign * quantity), 0)::BIGINT AS net_units,
       coalesce(sum(sign * quantity * unitprice::DECIMAL(23, 2)), 0)::DECIMAL(38, 2) AS net_amount
FROM images GROUP BY productid
