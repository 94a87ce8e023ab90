WITH calendar AS (
    SELECT d::DATE AS day, strftime(d, '%Y%m%d') AS datekey
    FROM generate_series(DATE '2012-06-01', DATE '2030-12-30', INTERVAL 1 DAY) days(d)
)
SELECT day AS date, datekey AS dimkey, year(day) || '-' || weekofyear(day) AS week,
       month(day)::INT AS month, year(day)::INT AS year, year(day) || '-' || quarter(day) AS quarter,
       strftime(day, '%a') AS dayofweek, isodow(day) >= 6 AS isweekend,
       count(DISTINCT order_id) AS orders, coalesce(sum(amount), 0)::DECIMAL(38, 2) AS amount
FROM calendar LEFT JOIN stored_fact USING (datekey)
GROUP BY day, datekey
