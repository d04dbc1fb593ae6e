-- Store mart rows that differ before and after the export is merged in.
WITH before_mart AS (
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
),
after_mart AS (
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
    r AS (
        SELECT h.order_id, h.user_id, h.store_id, h.driver_id, h.delivered_at, h.canceled_at,
               h.order_cancellation_reason, h.delivery_cost, f.order_turnover, f.order_revenue,
               trim(split_part(s.store_address, ',', 2), ' ') AS city,
               CAST(year(h.created_at) AS INTEGER) AS year, CAST(month(h.created_at) AS INTEGER) AS month,
               CAST(day(h.created_at) AS INTEGER) AS day
        FROM m_order_header h
        JOIN m_store_address s ON h.store_id = s.store_id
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
),
paired AS (
    SELECT CASE WHEN a.courier_changes IS NULL THEN b.year ELSE a.year END AS year, CASE WHEN a.courier_changes IS NULL THEN b.month ELSE a.month END AS month, CASE WHEN a.courier_changes IS NULL THEN b.day ELSE a.day END AS day, CASE WHEN a.courier_changes IS NULL THEN b.city ELSE a.city END AS city, CASE WHEN a.courier_changes IS NULL THEN b.store_id ELSE a.store_id END AS store_id,
           CASE WHEN b.courier_changes IS NULL THEN 'added'
                WHEN a.courier_changes IS NULL THEN 'removed'
                WHEN (b.turnover, b.revenue, b.profit, b.orders_created, b.orders_delivered, b.orders_canceled, b.orders_canceled_after_delivery, b.orders_canceled_service_error, b.unique_customers, b.avg_check, b.orders_per_customer, b.revenue_per_customer, b.active_couriers, b.courier_changes)
                     IS DISTINCT FROM (a.turnover, a.revenue, a.profit, a.orders_created, a.orders_delivered, a.orders_canceled, a.orders_canceled_after_delivery, a.orders_canceled_service_error, a.unique_customers, a.avg_check, a.orders_per_customer, a.revenue_per_customer, a.active_couriers, a.courier_changes) THEN 'changed' END AS change,
           b.turnover AS turnover_before, a.turnover AS turnover_after, b.revenue AS revenue_before, a.revenue AS revenue_after,
           b.orders_created AS orders_created_before, a.orders_created AS orders_created_after
    FROM before_mart b FULL JOIN after_mart a
      ON b.year IS NOT DISTINCT FROM a.year
     AND b.month IS NOT DISTINCT FROM a.month
     AND b.day IS NOT DISTINCT FROM a.day
     AND b.city IS NOT DISTINCT FROM a.city
     AND b.store_id IS NOT DISTINCT FROM a.store_id
)
SELECT * FROM paired WHERE change IS NOT NULL
