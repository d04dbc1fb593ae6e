-- Export rows each normalized table skips because its key is NULL.
SELECT 'users' AS table_name, count(*) FILTER (WHERE user_id IS NULL) AS skipped_rows FROM order_export
UNION ALL SELECT 'drivers', count(*) FILTER (WHERE driver_id IS NULL) FROM order_export
UNION ALL SELECT 'store', count(*) FILTER (WHERE store_id IS NULL) FROM order_export
UNION ALL SELECT 'item', count(*) FILTER (WHERE item_id IS NULL) FROM order_export
UNION ALL SELECT 'orders', count(*) FILTER (WHERE order_id IS NULL) FROM order_export
UNION ALL SELECT 'order_item', count(*) FILTER (WHERE order_id IS NULL OR item_id IS NULL) FROM order_export
