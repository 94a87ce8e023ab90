WITH calendar AS (
    SELECT d::DATE AS day, strftime(d, '%Y%m%d') AS datekey
    FROM generate_series(DATE '2012-06-01', DATE '2030-12-30', INTERVAL 1 DAY) days(d)
),
sales AS (
    SELECT customer_id, day, amount,
           date_trunc('month', min(day) OVER (PARTITION BY customer_id))::DATE AS cohort
    FROM stored_fact JOIN calendar USING (datekey) JOIN stored_dim_customer ON dimkey = customerkey
),
cohorts AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, day)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, coalesce(sum(amount), 0)::DECIMAL(38, 2) AS amount,
       active_customers / cohort_size AS retention
FROM sales JOIN cohorts USING (cohort)
GROUP BY cohort, months_since, cohort_size
