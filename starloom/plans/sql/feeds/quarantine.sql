WITH changes AS (
    SELECT 'customer_ct' AS feed, COLUMNS('^cdc_'), id, last_modified,
           [if(firstname IS NULL, 'null_firstname', NULL)] AS missing
    FROM customer_ct
    UNION
    SELECT 'product_ct' AS feed, COLUMNS('^cdc_'), id, last_modified,
           [if(productname IS NULL, 'null_productname', NULL),
            if(supplierid IS NULL, 'null_supplierid', NULL)] AS missing
    FROM product_ct
    UNION
    SELECT 'supplier_ct' AS feed, COLUMNS('^cdc_'), id, last_modified,
           [if(companyname IS NULL, 'null_companyname', NULL),
            if(contactname IS NULL, 'null_contactname', NULL)] AS missing
    FROM supplier_ct
    UNION
    SELECT 'order_ct' AS feed, COLUMNS('^cdc_'), id, last_modified,
           [if(ordernumber IS NULL, 'null_ordernumber', NULL),
            if(customerid IS NULL, 'null_customerid', NULL),
            if(totalamount IS NULL, 'null_totalamount', NULL)] AS missing
    FROM order_ct
    UNION
    SELECT 'order_item_ct' AS feed, COLUMNS('^cdc_'), id, last_modified,
           [if(orderid IS NULL, 'null_orderid', NULL),
            if(productid IS NULL, 'null_productid', NULL),
            if(unitprice IS NULL, 'null_unitprice', NULL),
            if(quantity IS NULL, 'null_quantity', NULL)] AS missing
    FROM order_item_ct
),
judged AS (
    SELECT *, unnest(CASE
        WHEN cdc_operation NOT BETWEEN 1 AND 4 THEN ['bad_operation']
        WHEN cdc_operation IN (2, 4) THEN missing || [
            if(last_modified IS NULL, 'null_last_modified', NULL),
            if(last_modified::DATE NOT BETWEEN '2012-06-01' AND '2030-12-30', 'outside_calendar', NULL)]
        END) AS reason
    FROM changes
)
SELECT feed, '0x' || lower(hex(cdc_start_lsn)) AS start_lsn, cdc_command_id AS command_id,
       cdc_operation AS operation, id, reason
FROM judged WHERE reason IS NOT NULL
