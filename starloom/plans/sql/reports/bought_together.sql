WITH baskets AS (
    SELECT DISTINCT order_id, product_id FROM stored_fact JOIN stored_dim_product ON dimkey = productkey
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM baskets)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets) / (a.orders * b.orders) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b
HAVING count(*) >= 3
