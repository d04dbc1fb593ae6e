-- Per courier and creation day: orders, delivered and canceled rows, stores.
SELECT driver_id, CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
       CAST(day(created_at) AS INTEGER) AS day, count(DISTINCT order_id) AS orders,
       count(delivered_at) AS delivered_rows, count(canceled_at) AS canceled_rows,
       count(DISTINCT store_id) AS stores
FROM order_header WHERE driver_id IS NOT NULL
GROUP BY driver_id, year(created_at), month(created_at), day(created_at)
