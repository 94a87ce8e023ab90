SELECT '0x' || lower(hex(o.cdc_start_lsn)) AS start_lsn, o.cdc_command_id AS command_id, o.id AS order_id,
       o.cdc_commit_time AS commit_time, o.totalamount AS total_amount, count(i.id) AS item_count,
       coalesce(sum(quantity * unitprice::DECIMAL(23, 2)), 0)::DECIMAL(38, 2) AS item_total
FROM (SELECT DISTINCT * FROM order_ct WHERE cdc_operation = 2) o
LEFT JOIN (SELECT DISTINCT * FROM order_item_ct WHERE cdc_operation = 2) i
    ON i.orderid = o.id
    AND i.cdc_commit_time BETWEEN o.cdc_commit_time - INTERVAL 1 HOUR AND o.cdc_commit_time + INTERVAL 1 HOUR
GROUP BY start_lsn, command_id, order_id, commit_time, total_amount
HAVING item_count = 0 OR total_amount IS DISTINCT FROM item_total
