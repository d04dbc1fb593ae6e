-- The export's 25 load columns, every row, values as stored.
SELECT order_id, user_id, user_phone, driver_id, driver_phone, store_id, store_address,
       created_at, address_text, paid_at, delivery_started_at, delivered_at, canceled_at,
       payment_type, order_discount, order_cancellation_reason, delivery_cost, item_id,
       item_title, item_category, item_quantity, item_price, item_discount,
       item_canceled_quantity, item_replaced_id
FROM order_export
