-- Rows loaded and set aside per table when the stricter schema's text lengths and keys are enforced.
WITH u AS (SELECT DISTINCT user_id, user_phone FROM order_export WHERE user_id IS NOT NULL),
d AS (SELECT DISTINCT driver_id, driver_phone FROM order_export WHERE driver_id IS NOT NULL),
s AS (SELECT DISTINCT store_id, store_address FROM order_export WHERE store_id IS NOT NULL),
i AS (SELECT DISTINCT item_id, item_title, item_category FROM order_export WHERE item_id IS NOT NULL),
o AS (
    SELECT DISTINCT order_id, user_id, store_id, driver_id, created_at, address_text, paid_at, delivery_started_at,
           delivered_at, canceled_at, payment_type, order_discount, order_cancellation_reason, delivery_cost
    FROM order_export WHERE order_id IS NOT NULL
),
l AS (
    SELECT DISTINCT order_id, item_id, item_quantity, item_price, item_discount, item_canceled_quantity, item_replaced_id
    FROM order_export WHERE order_id IS NOT NULL AND item_id IS NOT NULL
),
marked AS (
    SELECT 'users' AS table_name, user_id AS k1, NULL AS k2, coalesce(length(user_phone) > 50, false) AS long FROM u
    UNION ALL SELECT 'drivers', driver_id, NULL, coalesce(length(driver_phone) > 50, false) FROM d
    UNION ALL SELECT 'store', store_id, NULL, false FROM s
    UNION ALL SELECT 'item', item_id, NULL, coalesce(length(item_title) > 255, false) OR coalesce(length(item_category) > 100, false) FROM i
    UNION ALL SELECT 'orders', order_id, NULL, coalesce(length(payment_type) > 50, false) FROM o
    UNION ALL SELECT 'order_item', order_id, item_id, false FROM l
),
counted AS (SELECT *, count(*) OVER (PARTITION BY table_name, k1, k2, long) AS n FROM marked),
names(table_name) AS (VALUES ('users'), ('drivers'), ('store'), ('item'), ('orders'), ('order_item'))
SELECT table_name,
       count(*) FILTER (WHERE NOT long AND n = 1) AS loaded_rows,
       count(*) FILTER (WHERE long) AS too_long_rows,
       count(*) FILTER (WHERE NOT long AND n > 1) AS conflicting_rows
FROM names LEFT JOIN counted USING (table_name)
GROUP BY table_name
