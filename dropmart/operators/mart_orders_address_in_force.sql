-- Daily store mart after merging the export, each header under the address its store had when it was created.
WITH m_batch_ids AS (
    SELECT DISTINCT order_id FROM order_export WHERE order_id IS NOT NULL
),
m_order_header AS (
    SELECT order_id, user_id, store_id, driver_id, created_at, address_text, paid_at,
           delivery_started_at, delivered_at, canceled_at, payment_type, order_discount,
           order_cancellation_reason, delivery_cost
    FROM order_header WHERE order_id NOT IN (SELECT order_id FROM m_batch_ids)
    UNION ALL
    SELECT DISTINCT order_id, user_id, store_id, driver_id, created_at, address_text, paid_at,
           delivery_started_at, delivered_at, canceled_at, payment_type, order_discount,
           order_cancellation_reason, delivery_cost
    FROM order_export WHERE order_id IS NOT NULL
),
m_order_line AS (
    SELECT order_id, item_id, item_quantity, item_price, item_discount, item_canceled_quantity,
           item_replaced_id
    FROM order_line WHERE order_id NOT IN (SELECT order_id FROM m_batch_ids)
    UNION ALL
    SELECT order_id, item_id, item_quantity, item_price, item_discount, item_canceled_quantity,
           item_replaced_id
    FROM order_export WHERE order_id IS NOT NULL AND item_id IS NOT NULL
),
m_store_address AS (
    SELECT store_id, store_address FROM store_address
    UNION
    SELECT store_id, store_address FROM order_export WHERE store_id IS NOT NULL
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
    FROM m_order_line l JOIN m_order_header h ON l.order_id = h.order_id
    GROUP BY l.order_id
),
sightings AS (
    SELECT store_id, created_at, min(store_address) AS address
    FROM order_export
    WHERE store_id IS NOT NULL AND created_at IS NOT NULL AND store_address IS NOT NULL
    GROUP BY store_id, created_at
),
ends AS (
    SELECT store_id, arg_min(address, created_at) AS first_address, arg_max(address, created_at) AS last_address
    FROM sightings GROUP BY store_id
),
known AS (SELECT store_id, min(store_address) AS any_address FROM m_store_address GROUP BY store_id),
in_force AS (
    SELECT h.*,
           CASE WHEN e.store_id IS NULL THEN k.any_address
                WHEN h.created_at IS NULL THEN e.last_address
                ELSE coalesce(s.address, e.first_address) END AS store_address
    FROM m_order_header h
    JOIN known k ON h.store_id = k.store_id
    LEFT JOIN ends e ON h.store_id = e.store_id
    ASOF LEFT JOIN sightings s ON h.store_id = s.store_id AND h.created_at >= s.created_at
),
r AS (
    SELECT h.order_id, h.user_id, h.store_id, h.driver_id, h.delivered_at, h.canceled_at,
           h.order_cancellation_reason, h.delivery_cost, f.order_turnover, f.order_revenue,
           trim(split_part(h.store_address, ',', 2), ' ') AS city,
           CAST(year(h.created_at) AS INTEGER) AS year, CAST(month(h.created_at) AS INTEGER) AS month,
           CAST(day(h.created_at) AS INTEGER) AS day
    FROM in_force h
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
