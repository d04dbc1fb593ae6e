-- The six loaded tables keep their rows; the two marts, absent, are declared empty.
SELECT 'users' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT DISTINCT user_id, user_phone FROM order_export WHERE user_id IS NOT NULL
) AS t0
UNION ALL
SELECT 'drivers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT DISTINCT driver_id, driver_phone FROM order_export WHERE driver_id IS NOT NULL
) AS t1
UNION ALL
SELECT 'store' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT DISTINCT store_id, store_address FROM order_export WHERE store_id IS NOT NULL
) AS t2
UNION ALL
SELECT 'item' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT DISTINCT item_id, item_title, item_category FROM order_export WHERE item_id IS NOT NULL
) AS t3
UNION ALL
SELECT 'orders' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT DISTINCT order_id, user_id, store_id, driver_id, created_at, address_text, paid_at,
       delivery_started_at, delivered_at, canceled_at, payment_type, order_discount,
       order_cancellation_reason, delivery_cost
FROM order_export WHERE order_id IS NOT NULL
) AS t4
UNION ALL
SELECT 'order_item' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT order_id, item_id, item_quantity, item_price, item_discount, item_canceled_quantity,
       item_replaced_id
FROM order_export WHERE order_id IS NOT NULL AND item_id IS NOT NULL
) AS t5
UNION ALL
SELECT 'mart_orders' AS table_name, CAST(0 AS BIGINT) AS row_count
UNION ALL
SELECT 'mart_items', CAST(0 AS BIGINT)
