-- Rows stored per table by a full refresh: normalized tables, then marts built from them.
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
SELECT 'mart_orders' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH n_order_header AS (
    SELECT DISTINCT order_id, user_id, store_id, driver_id, created_at, address_text, paid_at,
           delivery_started_at, delivered_at, canceled_at, payment_type, order_discount,
           order_cancellation_reason, delivery_cost
    FROM order_export WHERE order_id IS NOT NULL
),
n_order_line AS (
    SELECT order_id, item_id, item_quantity, item_price, item_discount, item_canceled_quantity,
           item_replaced_id
    FROM order_export WHERE order_id IS NOT NULL AND item_id IS NOT NULL
),
n_store_address AS (
    SELECT DISTINCT store_id, store_address FROM order_export WHERE store_id IS NOT NULL
),
n_catalog_item AS (
    SELECT DISTINCT item_id, item_title, item_category FROM order_export WHERE item_id IS NOT NULL
),
fin AS (
    SELECT l.order_id,
           CAST(round(sum(CAST(l.item_price AS DECIMAL(20,2)) * CAST(l.item_quantity AS DECIMAL(10,0))
                 * CAST(1 - l.item_discount * 0.01 AS DECIMAL(6,4))
                 * CAST(1 - h.order_discount * 0.01 AS DECIMAL(6,4))), 2) AS DECIMAL(38,2)) AS order_turnover,
           CAST(round(sum(CAST(l.item_price AS DECIMAL(20,2))
                 * CAST(l.item_quantity - l.item_canceled_quantity AS DECIMAL(10,0))
                 * CAST(1 - l.item_discount * 0.01 AS DECIMAL(6,4))
                 * CAST(1 - h.order_discount * 0.01 AS DECIMAL(6,4))), 2) AS DECIMAL(38,2)) AS order_revenue
    FROM n_order_line l JOIN n_order_header h ON l.order_id = h.order_id
    GROUP BY l.order_id
),
r AS (
    SELECT h.order_id, h.user_id, h.store_id, h.driver_id, h.delivered_at, h.canceled_at,
           h.order_cancellation_reason, h.delivery_cost, f.order_turnover, f.order_revenue,
           trim(split_part(s.store_address, ',', 2), ' ') AS city,
           CAST(year(h.created_at) AS INTEGER) AS year, CAST(month(h.created_at) AS INTEGER) AS month,
           CAST(day(h.created_at) AS INTEGER) AS day
    FROM n_order_header h
    JOIN n_store_address s ON h.store_id = s.store_id
    JOIN fin f ON h.order_id = f.order_id
)
SELECT year,
       month,
       day,
       city,
       store_id,
       CAST(round(sum(order_turnover), 2) AS DECIMAL(14,2)) AS turnover,
       CAST(round(sum(order_revenue), 2) AS DECIMAL(14,2)) AS revenue,
       CAST(round(sum(order_revenue) - sum(delivery_cost), 2) AS DECIMAL(14,2)) AS profit,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders_created,
       CAST(count(delivered_at) AS BIGINT) AS orders_delivered,
       CAST(count(canceled_at) AS BIGINT) AS orders_canceled,
       CAST(count(*) FILTER (WHERE canceled_at IS NOT NULL AND delivered_at IS NOT NULL) AS BIGINT) AS orders_canceled_after_delivery,
       CAST(count(*) FILTER (WHERE order_cancellation_reason IN ('Ошибка приложения', 'Проблемы с оплатой')) AS BIGINT) AS orders_canceled_service_error,
       CAST(count(DISTINCT user_id) AS BIGINT) AS unique_customers,
       CAST(sign(CAST((sum(order_revenue)) * 100 AS BIGINT)) * ((2 * abs(CAST((sum(order_revenue)) * 100 AS BIGINT)) + (count(order_revenue))) // (2 * NULLIF(count(order_revenue), 0))) * 0.01 AS DECIMAL(14,2)) AS avg_check,
       CAST(sign(CAST((count(DISTINCT order_id)) * 100 AS BIGINT)) * ((2 * abs(CAST((count(DISTINCT order_id)) * 100 AS BIGINT)) + (count(DISTINCT user_id))) // (2 * NULLIF(count(DISTINCT user_id), 0))) * 0.01 AS DECIMAL(10,2)) AS orders_per_customer,
       CAST(sign(CAST((sum(order_revenue)) * 100 AS BIGINT)) * ((2 * abs(CAST((sum(order_revenue)) * 100 AS BIGINT)) + (count(DISTINCT user_id))) // (2 * NULLIF(count(DISTINCT user_id), 0))) * 0.01 AS DECIMAL(14,2)) AS revenue_per_customer,
       CAST(count(DISTINCT driver_id) AS BIGINT) AS active_couriers,
       CAST(0 AS INTEGER) AS courier_changes
FROM r
GROUP BY year, month, day, city, store_id
) AS t6
UNION ALL
SELECT 'mart_items' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH n_order_header AS (
    SELECT DISTINCT order_id, user_id, store_id, driver_id, created_at, address_text, paid_at,
           delivery_started_at, delivered_at, canceled_at, payment_type, order_discount,
           order_cancellation_reason, delivery_cost
    FROM order_export WHERE order_id IS NOT NULL
),
n_order_line AS (
    SELECT order_id, item_id, item_quantity, item_price, item_discount, item_canceled_quantity,
           item_replaced_id
    FROM order_export WHERE order_id IS NOT NULL AND item_id IS NOT NULL
),
n_store_address AS (
    SELECT DISTINCT store_id, store_address FROM order_export WHERE store_id IS NOT NULL
),
n_catalog_item AS (
    SELECT DISTINCT item_id, item_title, item_category FROM order_export WHERE item_id IS NOT NULL
),
r AS (
    SELECT CAST(year(h.created_at) AS INTEGER) AS year, CAST(month(h.created_at) AS INTEGER) AS month,
           CAST(day(h.created_at) AS INTEGER) AS day,
           trim(split_part(s.store_address, ',', 2), ' ') AS city, h.store_id, l.item_id, i.item_title, i.item_category,
           l.order_id, l.item_quantity, l.item_price, l.item_discount, l.item_canceled_quantity
    FROM n_order_line l
    JOIN n_order_header h ON l.order_id = h.order_id
    JOIN n_store_address s ON h.store_id = s.store_id
    JOIN n_catalog_item i ON l.item_id = i.item_id
)
SELECT year,
       month,
       day,
       city,
       store_id,
       item_id,
       item_title,
       item_category,
       CAST(round(sum(CAST(item_price AS DECIMAL(20,2)) * CAST(item_quantity AS DECIMAL(10,0))
             * CAST(1 - item_discount * 0.01 AS DECIMAL(6,4))), 2) AS DECIMAL(14,2)) AS item_turnover,
       CAST(sum(item_quantity) AS BIGINT) AS units_ordered,
       CAST(sum(item_canceled_quantity) AS BIGINT) AS units_canceled,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders_with_item,
       CAST(count(*) FILTER (WHERE item_canceled_quantity > 0) AS BIGINT) AS orders_with_item_canceled
FROM r
GROUP BY year, month, day, city, store_id, item_id, item_title, item_category
) AS t7
