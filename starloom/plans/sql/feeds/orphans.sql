WITH needs AS (
    SELECT 'order' AS parent, orderid AS parent_id, COLUMNS('^cdc_') FROM order_item_ct
    WHERE orderid NOT IN (SELECT order_id FROM stored_fact)
    UNION
    SELECT 'product' AS parent, productid AS parent_id, COLUMNS('^cdc_') FROM order_item_ct
    WHERE productid NOT IN (SELECT product_id FROM stored_dim_product)
    UNION
    SELECT 'customer' AS parent, customerid AS parent_id, COLUMNS('^cdc_') FROM order_ct
    WHERE customerid NOT IN (SELECT customer_id FROM stored_dim_customer)
    UNION
    SELECT 'supplier' AS parent, supplierid AS parent_id, COLUMNS('^cdc_') FROM product_ct
    WHERE supplierid NOT IN (SELECT supplier_id FROM stored_dim_supplier)
),
sightings AS (
    SELECT 'order' AS parent, id AS parent_id, cdc_operation, cdc_commit_time FROM order_ct
    UNION ALL SELECT 'product', id, cdc_operation, cdc_commit_time FROM product_ct
    UNION ALL SELECT 'customer', id, cdc_operation, cdc_commit_time FROM customer_ct
    UNION ALL SELECT 'supplier', id, cdc_operation, cdc_commit_time FROM supplier_ct
),
known AS (
    SELECT parent, parent_id, min(cdc_commit_time) AS known_at
    FROM sightings WHERE cdc_operation IN (2, 4) GROUP BY ALL
)
SELECT parent, parent_id, count(*) AS orphan_rows, min(cdc_commit_time) AS first_needed, known_at
FROM needs LEFT JOIN known USING (parent, parent_id)
WHERE cdc_operation IN (2, 4) AND parent_id IS NOT NULL AND (known_at IS NULL OR known_at > cdc_commit_time)
GROUP BY ALL
