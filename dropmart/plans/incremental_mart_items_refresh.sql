-- Daily item mart over the loaded tables after merging the export batch.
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
m_catalog_item AS (
    SELECT item_id, item_title, item_category FROM catalog_item
    UNION
    SELECT item_id, item_title, item_category FROM order_export WHERE item_id IS NOT NULL
),
r AS (
    SELECT CAST(year(h.created_at) AS INTEGER) AS year, CAST(month(h.created_at) AS INTEGER) AS month,
           CAST(day(h.created_at) AS INTEGER) AS day,
           trim(split_part(s.store_address, ',', 2), ' ') AS city, h.store_id, l.item_id, i.item_title, i.item_category,
           l.order_id, l.item_quantity, l.item_price, l.item_discount, l.item_canceled_quantity
    FROM m_order_line l
    JOIN m_order_header h ON l.order_id = h.order_id
    JOIN m_store_address s ON h.store_id = s.store_id
    JOIN m_catalog_item i ON l.item_id = i.item_id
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
