WITH images AS (SELECT DISTINCT * FROM customer_ct),
compared AS (
    SELECT '0x' || lower(hex(cdc_start_lsn)) AS start_lsn, cdc_command_id AS command_id,
           id AS customer_id, a.cdc_commit_time AS commit_time,
           unnest(['firstname', 'lastname', 'city', 'country', 'phone']) AS column_name,
           unnest([b.firstname, b.lastname, b.city, b.country, b.phone]) AS old_value,
           unnest([a.firstname, a.lastname, a.city, a.country, a.phone]) AS new_value
    FROM images b JOIN images a USING (cdc_start_lsn, cdc_command_id, id)
    WHERE b.cdc_operation = 3 AND a.cdc_operation = 4
)
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value
