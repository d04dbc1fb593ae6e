-- Values too long for their declared text column or outside 32-bit integers, per rule.
SELECT 'customer_phone' AS table_name, 'user_phone' AS column_name, 'max_length' AS rule,
       CAST(count(*) FILTER (WHERE length(user_phone) > 50) AS BIGINT) AS violations FROM customer_phone
UNION ALL SELECT 'courier_phone', 'driver_phone', 'max_length', count(*) FILTER (WHERE length(driver_phone) > 50) FROM courier_phone
UNION ALL SELECT 'order_header', 'payment_type', 'max_length', count(*) FILTER (WHERE length(payment_type) > 50) FROM order_header
UNION ALL SELECT 'catalog_item', 'item_category', 'max_length', count(*) FILTER (WHERE length(item_category) > 100) FROM catalog_item
UNION ALL SELECT 'catalog_item', 'item_title', 'max_length', count(*) FILTER (WHERE length(item_title) > 255) FROM catalog_item
UNION ALL SELECT 'customer_phone', 'user_id', 'int32', count(*) FILTER (WHERE user_id NOT BETWEEN -2147483648 AND 2147483647) FROM customer_phone
UNION ALL SELECT 'courier_phone', 'driver_id', 'int32', count(*) FILTER (WHERE driver_id NOT BETWEEN -2147483648 AND 2147483647) FROM courier_phone
UNION ALL SELECT 'store_address', 'store_id', 'int32', count(*) FILTER (WHERE store_id NOT BETWEEN -2147483648 AND 2147483647) FROM store_address
UNION ALL SELECT 'catalog_item', 'item_id', 'int32', count(*) FILTER (WHERE item_id NOT BETWEEN -2147483648 AND 2147483647) FROM catalog_item
UNION ALL SELECT 'order_header', 'order_id', 'int32', count(*) FILTER (WHERE order_id NOT BETWEEN -2147483648 AND 2147483647) FROM order_header
UNION ALL SELECT 'order_header', 'user_id', 'int32', count(*) FILTER (WHERE user_id NOT BETWEEN -2147483648 AND 2147483647) FROM order_header
UNION ALL SELECT 'order_header', 'store_id', 'int32', count(*) FILTER (WHERE store_id NOT BETWEEN -2147483648 AND 2147483647) FROM order_header
UNION ALL SELECT 'order_header', 'driver_id', 'int32', count(*) FILTER (WHERE driver_id NOT BETWEEN -2147483648 AND 2147483647) FROM order_header
UNION ALL SELECT 'order_line', 'order_id', 'int32', count(*) FILTER (WHERE order_id NOT BETWEEN -2147483648 AND 2147483647) FROM order_line
UNION ALL SELECT 'order_line', 'item_id', 'int32', count(*) FILTER (WHERE item_id NOT BETWEEN -2147483648 AND 2147483647) FROM order_line
UNION ALL SELECT 'order_line', 'item_quantity', 'int32', count(*) FILTER (WHERE item_quantity NOT BETWEEN -2147483648 AND 2147483647) FROM order_line
UNION ALL SELECT 'order_line', 'item_canceled_quantity', 'int32', count(*) FILTER (WHERE item_canceled_quantity NOT BETWEEN -2147483648 AND 2147483647) FROM order_line
UNION ALL SELECT 'order_line', 'item_replaced_id', 'int32', count(*) FILTER (WHERE item_replaced_id NOT BETWEEN -2147483648 AND 2147483647) FROM order_line
