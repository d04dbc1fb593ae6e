-- For each item, the ten other items held by most of its orders.
WITH held AS (SELECT DISTINCT order_id, item_id FROM order_line WHERE order_id IS NOT NULL AND item_id IS NOT NULL),
pairs AS (
    SELECT a.item_id, b.item_id AS other_item_id, count(*) AS orders_together
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.item_id <> b.item_id
    GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY item_id ORDER BY orders_together DESC, other_item_id) AS INTEGER) AS companion_rank
    FROM pairs
),
totals AS (SELECT item_id, count(*) AS orders_with_item FROM held GROUP BY item_id)
SELECT item_id, companion_rank, other_item_id, orders_together, orders_with_item
FROM ranked JOIN totals USING (item_id)
WHERE companion_rank <= 10
