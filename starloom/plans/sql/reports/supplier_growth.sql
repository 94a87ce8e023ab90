WITH calendar AS (
    SELECT d::DATE AS day, strftime(d, '%Y%m%d') AS datekey
    FROM generate_series(DATE '2012-06-01', DATE '2030-12-30', INTERVAL 1 DAY) days(d)
),
monthly AS (
    SELECT supplier_id, date_trunc('month', day)::DATE AS month_start, count(DISTINCT order_id) AS orders,
           coalesce(sum(amount), 0)::DECIMAL(38, 2) AS amount
    FROM stored_fact JOIN calendar USING (datekey) JOIN stored_dim_supplier ON dimkey = supplierkey
    GROUP BY ALL
)
SELECT m.*, coalesce(p.amount, 0) AS previous_amount, coalesce(y.amount, 0) AS year_ago_amount,
       if(p.amount > 0, (m.amount - p.amount)::DOUBLE / p.amount::DOUBLE, NULL) AS growth,
       if(sum(m.amount) OVER market > 0, m.amount::DOUBLE / sum(m.amount) OVER market, NULL) AS market_share
FROM monthly m
LEFT JOIN monthly p ON p.supplier_id = m.supplier_id AND p.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.supplier_id = m.supplier_id AND y.month_start = m.month_start - INTERVAL 12 MONTH
WINDOW market AS (PARTITION BY m.month_start)
