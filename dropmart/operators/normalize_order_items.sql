-- Every export row with both ids, as an order line, duplicates kept.
SELECT order_id, item_id, item_quantity, item_price, item_discount, item_canceled_quantity,
       item_replaced_id
FROM order_export WHERE order_id IS NOT NULL AND item_id IS NOT NULL
