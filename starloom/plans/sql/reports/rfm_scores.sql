WITH calendar AS (
    SELECT d::DATE AS day, strftime(d, '%Y%m%d') AS datekey
    FROM generate_series(DATE '2012-06-01', DATE '2030-12-30', INTERVAL 1 DAY) days(d)
),
customers AS (
    SELECT customer_id, max(day) AS last_day, count(DISTINCT order_id) AS orders,
           coalesce(sum(amount), 0)::DECIMAL(38, 2) AS amount
    FROM stored_fact JOIN calendar USING (datekey) JOIN stored_dim_customer ON dimkey = customerkey
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER ())::INT AS spend_score
FROM customers
