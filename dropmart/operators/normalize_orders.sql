-- Distinct order headers over all 14 header columns, among export rows with an order_id.
SELECT DISTINCT order_id, user_id, store_id, driver_id, created_at, address_text, paid_at,
       delivery_started_at, delivered_at, canceled_at, payment_type, order_discount,
       order_cancellation_reason, delivery_cost
FROM order_export WHERE order_id IS NOT NULL
