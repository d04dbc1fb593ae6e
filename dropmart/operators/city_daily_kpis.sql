-- Store-mart measures per creation day and city across the city's stores.
WITH fin AS (
    SELECT l.order_id,
           CAST(round(sum(CAST(l.item_price AS DECIMAL(20,2)) * CAST(l.item_quantity AS DECIMAL(10,0))
                 * CAST(1 - l.item_discount * 0.01 AS DECIMAL(6,4))
                 * CAST(1 - h.order_discount * 0.01 AS DECIMAL(6,4))), 2) AS DECIMAL(38,2)) AS order_turnover,
           CAST(round(sum(CAST(l.item_price AS DECIMAL(20,2))
                 * CAST(l.item_quantity - l.item_canceled_quantity AS DECIMAL(10,0))
                 * CAST(1 - l.item_discount * 0.01 AS DECIMAL(6,4))
                 * CAST(1 - h.order_discount * 0.01 AS DECIMAL(6,4))), 2) AS DECIMAL(38,2)) AS order_revenue
    FROM order_line l JOIN order_header h ON l.order_id = h.order_id
    GROUP BY l.order_id
),
r AS (
    SELECT h.order_id, h.user_id, h.store_id, h.driver_id, h.delivered_at, h.canceled_at,
           h.order_cancellation_reason, h.delivery_cost, f.order_turnover, f.order_revenue,
           trim(split_part(s.store_address, ',', 2), ' ') AS city,
           CAST(year(h.created_at) AS INTEGER) AS year, CAST(month(h.created_at) AS INTEGER) AS month,
           CAST(day(h.created_at) AS INTEGER) AS day
    FROM order_header h
    JOIN store_address s ON h.store_id = s.store_id
    JOIN fin f ON h.order_id = f.order_id
)
SELECT year,
       month,
       day,
       city,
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
       CAST(count(DISTINCT driver_id) AS BIGINT) AS active_couriers
FROM r
GROUP BY year, month, day, city
