-- Per order_id: row values present more than once and their surplus copies.
SELECT order_id, count(*) AS copy_groups, CAST(sum(occurrences - 1) AS BIGINT) AS surplus_rows
FROM (
    SELECT order_id, user_id, user_phone, driver_id, driver_phone, store_id, store_address, created_at, address_text, paid_at, delivery_started_at, delivered_at, canceled_at, payment_type, order_discount, order_cancellation_reason, delivery_cost, item_id, item_title, item_category, item_quantity, item_price, item_discount, item_canceled_quantity, item_replaced_id, count(*) AS occurrences
    FROM order_export
    GROUP BY ALL
    HAVING count(*) > 1
) AS copies
GROUP BY order_id
