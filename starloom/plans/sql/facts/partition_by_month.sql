WITH calendar AS (
    SELECT d::DATE AS day, strftime(d, '%Y%m%d') AS datekey
    FROM generate_series(DATE '2012-06-01', DATE '2030-12-30', INTERVAL 1 DAY) days(d)
)
SELECT coalesce(strftime(day, '%Y%m'), 'unknown') AS partition_month, count(*) AS fact_rows,
       count(DISTINCT order_id) AS orders, coalesce(sum(amount), 0)::DECIMAL(38, 2) AS amount,
       min(factkey) AS min_factkey, max(factkey) AS max_factkey
FROM stored_fact LEFT JOIN calendar USING (datekey)
GROUP BY ALL
