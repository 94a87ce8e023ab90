WITH calendar AS (
    SELECT d::DATE AS day, strftime(d, '%Y%m%d') AS datekey
    FROM generate_series(DATE '2012-06-01', DATE '2030-12-30', INTERVAL 1 DAY) days(d)
),
orders AS (
    SELECT * FROM order_ct WHERE cdc_operation = 2
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_start_lsn, cdc_command_id) = 1
),
items AS (
    SELECT * FROM order_item_ct WHERE cdc_operation = 2
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_start_lsn, cdc_command_id) = 1
),
stored_orders AS (
    SELECT * FROM stored_fact QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY factkey) = 1
)
SELECT i.id AS order_item_id, i.orderid AS order_id,
       CASE WHEN o.cdc_commit_time < i.cdc_commit_time THEN 'late' WHEN o.id IS NOT NULL THEN 'early'
            WHEN s.order_id IS NOT NULL THEN 'stored' ELSE 'waiting' END AS status,
       if(o.id IS NULL, s.order_number, o.ordernumber) AS order_number,
       if(o.id IS NULL, s.datekey, calendar.datekey) AS datekey,
       (i.quantity * i.unitprice::DECIMAL(23, 2))::DECIMAL(23, 2) AS amount
FROM items i
ANTI JOIN stored_fact f ON f.order_item_id = i.id
LEFT JOIN orders o ON o.id = i.orderid
LEFT JOIN calendar ON day = o.last_modified::DATE
LEFT JOIN stored_orders s ON s.order_id = i.orderid
WHERE o.cdc_commit_time::DATE IS DISTINCT FROM i.cdc_commit_time::DATE
