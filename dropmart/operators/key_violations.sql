-- Declared-key values that repeat or contain NULL, per loaded table.
SELECT 'customer_phone' AS table_name, user_id AS key1, CAST(NULL AS BIGINT) AS key2, count(*) AS row_count
FROM customer_phone GROUP BY user_id HAVING count(*) > 1 OR user_id IS NULL
UNION ALL
SELECT 'courier_phone', driver_id, NULL, count(*) FROM courier_phone GROUP BY driver_id
HAVING count(*) > 1 OR driver_id IS NULL
UNION ALL
SELECT 'store_address', store_id, NULL, count(*) FROM store_address GROUP BY store_id
HAVING count(*) > 1 OR store_id IS NULL
UNION ALL
SELECT 'catalog_item', item_id, NULL, count(*) FROM catalog_item GROUP BY item_id
HAVING count(*) > 1 OR item_id IS NULL
UNION ALL
SELECT 'order_header', order_id, NULL, count(*) FROM order_header GROUP BY order_id
HAVING count(*) > 1 OR order_id IS NULL
UNION ALL
SELECT 'order_line', order_id, item_id, count(*) FROM order_line GROUP BY order_id, item_id
HAVING count(*) > 1 OR order_id IS NULL OR item_id IS NULL
