SELECT p.dimkey AS productkey, s.dimkey AS supplierkey, p.product_id, p.supplier_id, p.unit_price,
       s.company_name, s.country AS supplier_country,
       greatest(p.start_date, s.start_date) AS valid_from, least(p.end_date, s.end_date) AS valid_to
FROM stored_dim_product p
LEFT JOIN stored_dim_supplier s
    ON s.supplier_id = p.supplier_id AND greatest(p.start_date, s.start_date) < least(p.end_date, s.end_date)
