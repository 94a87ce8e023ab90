WITH sales AS (
    SELECT order_id, customer_id, amount,
           coalesce(nullif(lower(trim(c.country, ' ')), ''), 'unknown') AS customer_country,
           coalesce(nullif(lower(trim(s.country, ' ')), ''), 'unknown') AS supplier_country
    FROM stored_fact
    LEFT JOIN stored_dim_customer c ON c.dimkey = customerkey
    LEFT JOIN stored_dim_supplier s ON s.dimkey = supplierkey
)
SELECT customer_country, supplier_country, count(*) AS fact_rows, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers, coalesce(sum(amount), 0)::DECIMAL(38, 2) AS amount
FROM sales GROUP BY CUBE (customer_country, supplier_country)
HAVING count(*) > 0
