SELECT id AS order_item_id,
       (SELECT coalesce(max(factkey), 0) FROM stored_fact) + row_number() OVER (ORDER BY id) AS factkey
FROM (SELECT id FROM order_item_ct WHERE cdc_operation = 2 EXCEPT SELECT order_item_id FROM stored_fact)
