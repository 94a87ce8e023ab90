WITH latest AS (
    SELECT * FROM stored_dim_product
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY start_date DESC, dimkey DESC) = 1
),
roles AS (
    SELECT amount, past.supplier_id IS DISTINCT FROM latest.supplier_id AS moved,
           unnest([past.supplier_id, latest.supplier_id]) AS supplier_id, unnest([true, false]) AS was
    FROM stored_fact JOIN stored_dim_product past ON past.dimkey = productkey JOIN latest USING (product_id)
)
SELECT supplier_id,
       coalesce(sum(amount) FILTER (was), 0)::DECIMAL(38, 2) AS amount_as_was,
       coalesce(sum(amount) FILTER (NOT was), 0)::DECIMAL(38, 2) AS amount_as_is,
       coalesce(sum(amount) FILTER (was AND moved), 0)::DECIMAL(38, 2) AS amount_lost,
       coalesce(sum(amount) FILTER (NOT was AND moved), 0)::DECIMAL(38, 2) AS amount_gained
FROM roles GROUP BY supplier_id
