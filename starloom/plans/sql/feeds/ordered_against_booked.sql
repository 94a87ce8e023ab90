WITH calendar AS (
    SELECT d::DATE AS day, strftime(d, '%Y%m%d') AS datekey
    FROM generate_series(DATE '2012-06-01', DATE '2030-12-30', INTERVAL 1 DAY) days(d)
),
orders AS (
    SELECT * FROM order_ct WHERE cdc_operation = 2
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_start_lsn, cdc_command_id) = 1
),
dated AS (
    SELECT totalamount, a.day AS ordered, b.day AS booked
    FROM orders
    LEFT JOIN calendar a ON a.day = orderdate::DATE
    LEFT JOIN calendar b ON b.day = last_modified::DATE
),
roles AS (
    SELECT *, ordered AS calendar_day, true AS is_ordered FROM dated
    UNION ALL SELECT *, booked, false FROM dated
)
SELECT calendar_day,
       count(*) FILTER (is_ordered) AS ordered_count,
       coalesce(sum(totalamount) FILTER (is_ordered), 0)::DECIMAL(38, 2) AS ordered_amount,
       count(*) FILTER (NOT is_ordered) AS booked_count,
       coalesce(sum(totalamount) FILTER (NOT is_ordered), 0)::DECIMAL(38, 2) AS booked_amount,
       count(*) FILTER (is_ordered AND ordered IS DISTINCT FROM booked) AS shifted_count
FROM roles GROUP BY calendar_day
