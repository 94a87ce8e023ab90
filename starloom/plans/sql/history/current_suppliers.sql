WITH changed AS (
    SELECT * FROM supplier_ct WHERE cdc_operation IN (1, 2, 4)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY cdc_start_lsn DESC, cdc_command_id DESC, cdc_operation DESC) = 1
),
stored AS (
    SELECT * FROM stored_dim_supplier
    QUALIFY row_number() OVER (PARTITION BY supplier_id ORDER BY start_date DESC, dimkey DESC) = 1
)
SELECT * EXCLUDE (dimkey, start_date, end_date), false AS is_deleted, start_date AS changed_at
FROM stored WHERE supplier_id NOT IN (SELECT id FROM changed)
UNION ALL
SELECT id, companyname, contactname, contacttitle, city, country, phone, fax,
       cdc_operation = 1, cdc_commit_time
FROM changed
