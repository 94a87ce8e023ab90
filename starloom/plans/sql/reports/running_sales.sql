WITH calendar AS (
    SELECT d::DATE AS day, strftime(d, '%Y%m%d') AS datekey
    FROM generate_series(DATE '2012-06-01', DATE '2030-12-30', INTERVAL 1 DAY) days(d)
),
daily AS (
    SELECT product_id, day, coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0) AS amount
    FROM stored_fact JOIN calendar USING (datekey) JOIN stored_dim_product ON dimkey = productkey
    GROUP BY ALL
)
SELECT d.product_id, d.day AS sale_date, d.units,
       sum(e.units) FILTER (d.day - e.day < 7)::BIGINT AS units_7d,
       sum(e.units) FILTER (d.day - e.day < 28)::BIGINT AS units_28d,
       sum(e.amount) FILTER (year(e.day) = year(d.day)) AS amount_ytd
FROM daily d JOIN daily e ON e.product_id = d.product_id AND e.day <= d.day
GROUP BY ALL
