WITH RECURSIVE touches AS (
    SELECT cdc_start_lsn AS lsn, id AS order_id FROM order_ct
    UNION SELECT cdc_start_lsn, orderid FROM order_item_ct
),
links AS (SELECT DISTINCT a.lsn AS here, b.lsn AS there FROM touches a JOIN touches b USING (order_id)),
reached(lsn, origin) AS (
    SELECT lsn, lsn FROM touches
    UNION SELECT there, origin FROM reached JOIN links ON here = lsn WHERE origin < there
)
SELECT '0x' || lower(hex(lsn)) AS start_lsn, '0x' || lower(hex(lowest)) AS group_lsn,
       count(*) OVER (PARTITION BY lowest) AS group_size,
       row_number() OVER (PARTITION BY lowest ORDER BY lsn) AS replay_position
FROM (SELECT lsn, min(origin) AS lowest FROM reached GROUP BY lsn)
