-- Daily item mart: lines x headers x store addresses x catalog rows, inner joins.
WITH r AS (
    SELECT CAST(year(h.created_at) AS INTEGER) AS year, CAST(month(h.created_at) AS INTEGER) AS month,
           CAST(day(h.created_at) AS INTEGER) AS day,
           trim(split_part(s.store_address, ',', 2), ' ') AS city, h.store_id, l.item_id, i.item_title, i.item_category,
           l.order_id, l.item_quantity, l.item_price, l.item_discount, l.item_canceled_quantity
    FROM order_line l
    JOIN order_header h ON l.order_id = h.order_id
    JOIN store_address s ON h.store_id = s.store_id
    JOIN catalog_item i ON l.item_id = i.item_id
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
