WITH events AS (
    SELECT *, row_number() OVER (ORDER BY cdc_start_lsn, cdc_command_id, cdc_operation) AS place
    FROM (SELECT DISTINCT * FROM order_ct WHERE cdc_operation IN (1, 2, 4))
),
orders AS (
    SELECT id AS order_id,
           first(cdc_commit_time ORDER BY place) FILTER (cdc_operation = 2) AS created_at,
           first(totalamount ORDER BY place) FILTER (cdc_operation = 2) AS first_total,
           count(*) FILTER (cdc_operation = 4) AS amendments,
           last(cdc_commit_time ORDER BY place) FILTER (cdc_operation = 4) AS amended_at,
           last(if(cdc_operation = 1, cdc_commit_time, NULL) ORDER BY place) AS cancelled_at,
           last(totalamount ORDER BY place) AS last_total
    FROM events GROUP BY id
)
SELECT orders.*,
       count(*) FILTER (cdc_operation = 2) AS items_added,
       count(*) FILTER (cdc_operation = 4) AS items_changed,
       count(*) FILTER (cdc_operation = 1) AS items_removed
FROM orders LEFT JOIN (SELECT DISTINCT * FROM order_item_ct) ON orderid = order_id
GROUP BY ALL
