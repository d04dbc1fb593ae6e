-- Per store and creation day: orders, orders that changed courier, total courier changes.
SELECT year, month, day, store_id, count(*) AS orders,
       count(*) FILTER (WHERE couriers >= 2) AS orders_with_change,
       CAST(sum(greatest(couriers - 1, 0)) AS BIGINT) AS courier_changes
FROM (
    SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
           CAST(day(created_at) AS INTEGER) AS day, store_id, order_id,
           count(DISTINCT driver_id) AS couriers
    FROM order_header
    GROUP BY ALL
) AS per_order
GROUP BY year, month, day, store_id
