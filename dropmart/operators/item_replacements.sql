-- Orders in which an item has a replacement, per pair, and all orders of the item.
SELECT p.item_id, p.item_replaced_id, p.orders, t.item_orders
FROM (
    SELECT item_id, item_replaced_id, count(DISTINCT order_id) AS orders
    FROM order_line WHERE item_replaced_id IS NOT NULL
    GROUP BY item_id, item_replaced_id
) p
JOIN (SELECT item_id, count(DISTINCT order_id) AS item_orders FROM order_line GROUP BY item_id) t
  ON p.item_id IS NOT DISTINCT FROM t.item_id
