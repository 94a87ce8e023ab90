WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY factkey) AS place
    FROM stored_fact
),
survivors AS (
    SELECT order_id, order_item_id, min(factkey) AS stored_factkey,
           max(amount) FILTER (place = 1) AS kept_amount, max(customerkey) FILTER (place = 1) AS customerkey,
           count(*) FILTER (place > 1) AS removed_rows,
           coalesce(sum(amount) FILTER (place > 1), 0)::DECIMAL(38, 2) AS removed_amount,
           row_number() OVER (PARTITION BY min(factkey) ORDER BY order_id) > 1 AS rekeyed
    FROM ranked GROUP BY order_id, order_item_id
)
SELECT order_id, order_item_id,
       if(rekeyed, (SELECT max(factkey) FROM stored_fact) + row_number() OVER by_id, stored_factkey) AS factkey,
       stored_factkey, rekeyed, kept_amount AS amount, customerkey, removed_rows, removed_amount
FROM survivors
WINDOW by_id AS (PARTITION BY rekeyed ORDER BY order_id, order_item_id NULLS FIRST)
