WITH changed AS (
    SELECT id AS supplier_id, companyname AS company_name, contactname AS contact_name,
           contacttitle AS contact_title, city, country, phone, fax,
           last_modified AS start_date
    FROM supplier_ct
    WHERE cdc_operation IN (2, 4) AND last_modified < TIMESTAMP '2030-12-30'
    QUALIFY row_number() OVER (
        PARTITION BY id, last_modified ORDER BY cdc_start_lsn DESC, cdc_command_id DESC, cdc_operation DESC) = 1
),
added AS (
    SELECT (SELECT coalesce(max(dimkey), 0) FROM stored_dim_supplier)
           + row_number() OVER (ORDER BY supplier_id, start_date) AS dimkey, *
    FROM changed ANTI JOIN stored_dim_supplier USING (supplier_id, start_date)
)
SELECT * EXCLUDE (end_date),
       CASE WHEN supplier_id IN (SELECT supplier_id FROM added)
            THEN coalesce(lead(start_date) OVER history, TIMESTAMP '2030-12-30')
            ELSE end_date END AS end_date
FROM (SELECT * FROM stored_dim_supplier UNION ALL BY NAME SELECT * FROM added)
WINDOW history AS (PARTITION BY supplier_id ORDER BY start_date, dimkey)
