-- Per load column of the export: NULL rows, all rows, distinct non-NULL values.
SELECT 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_rows, count(*) AS total_rows, count(DISTINCT order_id) AS distinct_values FROM order_export
UNION ALL
SELECT 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_rows, count(*) AS total_rows, count(DISTINCT user_id) AS distinct_values FROM order_export
UNION ALL
SELECT 'user_phone' AS column_name, count(*) FILTER (WHERE user_phone IS NULL) AS null_rows, count(*) AS total_rows, count(DISTINCT user_phone) AS distinct_values FROM order_export
UNION ALL
SELECT 'driver_id' AS column_name, count(*) FILTER (WHERE driver_id IS NULL) AS null_rows, count(*) AS total_rows, count(DISTINCT driver_id) AS distinct_values FROM order_export
UNION ALL
SELECT 'driver_phone' AS column_name, count(*) FILTER (WHERE driver_phone IS NULL) AS null_rows, count(*) AS total_rows, count(DISTINCT driver_phone) AS distinct_values FROM order_export
UNION ALL
SELECT 'store_id' AS column_name, count(*) FILTER (WHERE store_id IS NULL) AS null_rows, count(*) AS total_rows, count(DISTINCT store_id) AS distinct_values FROM order_export
UNION ALL
SELECT 'store_address' AS column_name, count(*) FILTER (WHERE store_address IS NULL) AS null_rows, count(*) AS total_rows, count(DISTINCT store_address) AS distinct_values FROM order_export
UNION ALL
SELECT 'created_at' AS column_name, count(*) FILTER (WHERE created_at IS NULL) AS null_rows, count(*) AS total_rows, count(DISTINCT created_at) AS distinct_values FROM order_export
UNION ALL
SELECT 'address_text' AS column_name, count(*) FILTER (WHERE address_text IS NULL) AS null_rows, count(*) AS total_rows, count(DISTINCT address_text) AS distinct_values FROM order_export
UNION ALL
SELECT 'paid_at' AS column_name, count(*) FILTER (WHERE paid_at IS NULL) AS null_rows, count(*) AS total_rows, count(DISTINCT paid_at) AS distinct_values FROM order_export
UNION ALL
SELECT 'delivery_started_at' AS column_name, count(*) FILTER (WHERE delivery_started_at IS NULL) AS null_rows, count(*) AS total_rows, count(DISTINCT delivery_started_at) AS distinct_values FROM order_export
UNION ALL
SELECT 'delivered_at' AS column_name, count(*) FILTER (WHERE delivered_at IS NULL) AS null_rows, count(*) AS total_rows, count(DISTINCT delivered_at) AS distinct_values FROM order_export
UNION ALL
SELECT 'canceled_at' AS column_name, count(*) FILTER (WHERE canceled_at IS NULL) AS null_rows, count(*) AS total_rows, count(DISTINCT canceled_at) AS distinct_values FROM order_export
UNION ALL
SELECT 'payment_type' AS column_name, count(*) FILTER (WHERE payment_type IS NULL) AS null_rows, count(*) AS total_rows, count(DISTINCT payment_type) AS distinct_values FROM order_export
UNION ALL
SELECT 'order_discount' AS column_name, count(*) FILTER (WHERE order_discount IS NULL) AS null_rows, count(*) AS total_rows, count(DISTINCT order_discount) AS distinct_values FROM order_export
UNION ALL
SELECT 'order_cancellation_reason' AS column_name, count(*) FILTER (WHERE order_cancellation_reason IS NULL) AS null_rows, count(*) AS total_rows, count(DISTINCT order_cancellation_reason) AS distinct_values FROM order_export
UNION ALL
SELECT 'delivery_cost' AS column_name, count(*) FILTER (WHERE delivery_cost IS NULL) AS null_rows, count(*) AS total_rows, count(DISTINCT delivery_cost) AS distinct_values FROM order_export
UNION ALL
SELECT 'item_id' AS column_name, count(*) FILTER (WHERE item_id IS NULL) AS null_rows, count(*) AS total_rows, count(DISTINCT item_id) AS distinct_values FROM order_export
UNION ALL
SELECT 'item_title' AS column_name, count(*) FILTER (WHERE item_title IS NULL) AS null_rows, count(*) AS total_rows, count(DISTINCT item_title) AS distinct_values FROM order_export
UNION ALL
SELECT 'item_category' AS column_name, count(*) FILTER (WHERE item_category IS NULL) AS null_rows, count(*) AS total_rows, count(DISTINCT item_category) AS distinct_values FROM order_export
UNION ALL
SELECT 'item_quantity' AS column_name, count(*) FILTER (WHERE item_quantity IS NULL) AS null_rows, count(*) AS total_rows, count(DISTINCT item_quantity) AS distinct_values FROM order_export
UNION ALL
SELECT 'item_price' AS column_name, count(*) FILTER (WHERE item_price IS NULL) AS null_rows, count(*) AS total_rows, count(DISTINCT item_price) AS distinct_values FROM order_export
UNION ALL
SELECT 'item_discount' AS column_name, count(*) FILTER (WHERE item_discount IS NULL) AS null_rows, count(*) AS total_rows, count(DISTINCT item_discount) AS distinct_values FROM order_export
UNION ALL
SELECT 'item_canceled_quantity' AS column_name, count(*) FILTER (WHERE item_canceled_quantity IS NULL) AS null_rows, count(*) AS total_rows, count(DISTINCT item_canceled_quantity) AS distinct_values FROM order_export
UNION ALL
SELECT 'item_replaced_id' AS column_name, count(*) FILTER (WHERE item_replaced_id IS NULL) AS null_rows, count(*) AS total_rows, count(DISTINCT item_replaced_id) AS distinct_values FROM order_export
