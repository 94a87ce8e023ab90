WITH products AS (
    SELECT product_id, sum(amount) AS amount
    FROM stored_fact JOIN stored_dim_product ON dimkey = productkey
    GROUP BY product_id HAVING sum(amount) > 0
)
SELECT product_id, row_number() OVER ranking AS place, amount, sum(amount) OVER ranking AS cumulative_amount,
       CASE WHEN (cumulative_amount - amount) * 100 < sum(amount) OVER () * 80 THEN 'A'
            WHEN (cumulative_amount - amount) * 100 < sum(amount) OVER () * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM products
WINDOW ranking AS (ORDER BY amount DESC, product_id)
