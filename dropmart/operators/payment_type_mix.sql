-- Header rows, orders, deliveries and cancellations per store, creation day and exact payment type.
SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
       CAST(day(created_at) AS INTEGER) AS day, store_id, payment_type,
       count(*) AS header_rows, count(DISTINCT order_id) AS orders,
       count(delivered_at) AS delivered_rows, count(canceled_at) AS canceled_rows
FROM order_header
GROUP BY year(created_at), month(created_at), day(created_at), store_id, payment_type
