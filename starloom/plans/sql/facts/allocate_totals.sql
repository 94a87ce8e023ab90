WITH lines AS (
    SELECT *, (greatest(amount, 0) * 100)::HUGEINT AS cents FROM stored_fact
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY factkey) = 1
),
weighted AS (
    SELECT *, CASE WHEN sum(cents) OVER (PARTITION BY order_id) > 0 THEN cents ELSE 1 END AS weight,
           (first_value(total_amount::DECIMAL(38, 2)) OVER (PARTITION BY order_id ORDER BY factkey) * 100)::HUGEINT
               AS total
    FROM lines
),
running AS (
    SELECT *, sum(weight) OVER (PARTITION BY order_id ORDER BY order_item_id NULLS FIRST) AS so_far,
           sum(weight) OVER (PARTITION BY order_id) AS whole
    FROM weighted
)
SELECT order_id, order_item_id, factkey, productkey, amount,
       ((total * so_far // whole - total * (so_far - weight) // whole)::DECIMAL(20, 0) * 0.01)::DECIMAL(18, 2)
           AS allocated_amount
FROM running
