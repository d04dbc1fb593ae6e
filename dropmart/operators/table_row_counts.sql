-- All rows of every loaded table.
SELECT 'order_header' AS table_name, count(*) AS row_count FROM order_header
UNION ALL SELECT 'order_line', count(*) FROM order_line
UNION ALL SELECT 'store_address', count(*) FROM store_address
UNION ALL SELECT 'catalog_item', count(*) FROM catalog_item
UNION ALL SELECT 'customer_phone', count(*) FROM customer_phone
UNION ALL SELECT 'courier_phone', count(*) FROM courier_phone
