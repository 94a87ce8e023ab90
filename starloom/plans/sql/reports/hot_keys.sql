WITH uses AS (
    SELECT 'product' AS kind, productid AS hot_id FROM order_item_ct
    UNION ALL SELECT 'customer', customerid FROM order_ct
)
SELECT kind, hot_id, count(*) AS estimated_rows, sum(count(*)) OVER (PARTITION BY kind)::BIGINT AS total_rows
FROM uses WHERE hot_id IS NOT NULL
GROUP BY kind, hot_id
QUALIFY estimated_rows * 200 >= total_rows
