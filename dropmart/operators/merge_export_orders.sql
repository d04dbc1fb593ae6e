-- Loaded headers of orders absent from the batch, plus the batch's distinct headers.
SELECT order_id, user_id, store_id, driver_id, created_at, address_text, paid_at,
       delivery_started_at, delivered_at, canceled_at, payment_type, order_discount,
       order_cancellation_reason, delivery_cost
FROM order_header h
WHERE NOT EXISTS (SELECT 1 FROM order_export e WHERE e.order_id = h.order_id)
UNION ALL
SELECT DISTINCT order_id, user_id, store_id, driver_id, created_at, address_text, paid_at,
       delivery_started_at, delivered_at, canceled_at, payment_type, order_discount,
       order_cancellation_reason, delivery_cost
FROM order_export WHERE order_id IS NOT NULL
