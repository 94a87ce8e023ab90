WITH calendar AS (
    SELECT d::DATE AS day, strftime(d, '%Y%m%d') AS datekey
    FROM generate_series(DATE '2012-06-01', DATE '2030-12-30', INTERVAL 1 DAY) days(d)
),
periods AS (
    SELECT *, unnest(['all', 'year', 'quarter', 'month', 'week']) AS grain,
           unnest(['all', year(day)::VARCHAR, year(day) || '-' || quarter(day), year(day) || '-' || month(day),
                   year(day) || '-' || weekofyear(day)]) AS period
    FROM calendar
)
SELECT grain, period, count(DISTINCT order_id) AS orders, count(order_item_id) AS item_rows,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(f.amount), 0)::DECIMAL(38, 2) AS amount,
       coalesce(sum(f.amount) FILTER (isodow(day) >= 6), 0)::DECIMAL(38, 2) AS weekend_amount
FROM stored_fact f JOIN periods USING (datekey)
GROUP BY ALL
