-- Creation year, month and day of each header row.
SELECT order_id, created_at,
       CAST(year(created_at) AS INTEGER) AS year,
       CAST(month(created_at) AS INTEGER) AS month,
       CAST(day(created_at) AS INTEGER) AS day
FROM order_header
