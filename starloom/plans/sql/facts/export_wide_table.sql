WITH calendar AS (
    SELECT d::DATE AS day, strftime(d, '%Y%m%d') AS datekey
    FROM generate_series(DATE '2012-06-01', DATE '2030-12-30', INTERVAL 1 DAY) days(d)
)
SELECT order_id, order_item_id, quantity, amount,
       day AS sale_date, year(day) || '-' || quarter(day) AS quarter, isodow(day) >= 6 AS isweekend,
       c.customer_id, c.city AS customer_city, c.country AS customer_country,
       p.product_id, p.product_name, p.unit_price AS list_price,
       s.supplier_id, s.company_name, s.country AS supplier_country
FROM stored_fact
LEFT JOIN calendar USING (datekey)
LEFT JOIN stored_dim_customer c ON c.dimkey = customerkey
LEFT JOIN stored_dim_product p ON p.dimkey = productkey
LEFT JOIN stored_dim_supplier s ON s.dimkey = supplierkey
