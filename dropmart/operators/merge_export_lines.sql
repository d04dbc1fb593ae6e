-- Loaded lines of orders absent from the batch, plus every batch line.
SELECT order_id, item_id, item_quantity, item_price, item_discount, item_canceled_quantity,
       item_replaced_id
FROM order_line l
WHERE NOT EXISTS (SELECT 1 FROM order_export e WHERE e.order_id = l.order_id)
UNION ALL
SELECT order_id, item_id, item_quantity, item_price, item_discount, item_canceled_quantity,
       item_replaced_id
FROM order_export WHERE order_id IS NOT NULL AND item_id IS NOT NULL
