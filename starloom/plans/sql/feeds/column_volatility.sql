WITH changes AS (
    SELECT 'customer_ct' AS feed, ['firstname', 'lastname', 'city', 'country', 'phone'] AS attributes,
           COLUMNS('^cdc_')
    FROM customer_ct
    UNION SELECT 'product_ct', ['productname', 'supplierid', 'unitprice', 'package', 'isdiscontinued'],
                 COLUMNS('^cdc_')
    FROM product_ct
    UNION SELECT 'supplier_ct', ['companyname', 'contactname', 'contacttitle', 'city', 'country', 'phone', 'fax'],
                 COLUMNS('^cdc_')
    FROM supplier_ct
    UNION SELECT 'order_ct', ['orderdate', 'ordernumber', 'customerid', 'totalamount'], COLUMNS('^cdc_')
    FROM order_ct
    UNION SELECT 'order_item_ct', ['orderid', 'productid', 'unitprice', 'quantity'], COLUMNS('^cdc_')
    FROM order_item_ct
),
updates AS (
    SELECT feed, attributes, ('0x0' || hex(cdc_update_mask))::BIGINT AS mask,
           list_filter(attributes, lambda name, place: (mask >> place) % 2 = 1) AS flagged
    FROM changes WHERE cdc_operation = 4
)
SELECT feed, column_name, count(*) AS updates,
       count(*) FILTER (list_contains(flagged, column_name)) AS changed,
       count(*) FILTER (flagged = [column_name]) AS changed_alone
FROM (SELECT feed, flagged, unnest(attributes) AS column_name FROM updates)
GROUP BY ALL
