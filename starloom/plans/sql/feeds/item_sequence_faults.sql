WITH images AS (
    SELECT DISTINCT *, cdc_operation AS op, (cdc_start_lsn, cdc_command_id) AS command,
           (orderid, productid, unitprice, quantity) AS image
    FROM order_item_ct WHERE cdc_operation BETWEEN 1 AND 4
),
chained AS (
    SELECT *, coalesce(lag(op) OVER log, 0) AS op_before, coalesce(lead(op) OVER log, 0) AS op_after,
           lag(command) OVER log AS command_before, lead(command) OVER log AS command_after,
           lag(image) OVER log AS image_before
    FROM images
    WINDOW log AS (PARTITION BY id ORDER BY cdc_start_lsn, cdc_command_id, cdc_operation)
),
judged AS (
    SELECT *, unnest([
        if(op = 3 AND NOT (op_after = 4 AND command_after = command), 'no_after_image', NULL),
        if(op = 4 AND NOT (op_before = 3 AND command_before = command), 'no_before_image', NULL),
        if(op = 2 AND op_before IN (2, 3, 4), 'insert_over_live', NULL),
        if(op IN (1, 3, 4) AND op_before = 1, 'change_after_delete', NULL),
        if(op IN (1, 3) AND op_before IN (2, 4) AND image IS DISTINCT FROM image_before,
           'image_mismatch', NULL)]) AS fault
    FROM chained
)
SELECT id AS order_item_id,
       '0x' || lower(hex(cdc_start_lsn)) AS start_lsn, cdc_command_id AS command_id, cdc_operation AS operation, fault
FROM judged WHERE fault IS NOT NULL
