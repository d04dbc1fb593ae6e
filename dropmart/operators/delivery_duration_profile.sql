-- Per store and creation day: delivered header rows, orders, early rows, median and p90 minutes.
SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
       CAST(day(created_at) AS INTEGER) AS day, store_id,
       count(*) AS delivered_rows, count(DISTINCT order_id) AS orders,
       count(*) FILTER (WHERE delivered_at < created_at) AS early_rows,
       CAST(round(quantile_cont(CASE WHEN delivered_at >= created_at
                                     THEN floor(epoch(delivered_at - created_at) / 60) END, 0.5), 1) AS DECIMAL(10,1)) AS median_minutes,
       CAST(round(quantile_cont(CASE WHEN delivered_at >= created_at
                                     THEN floor(epoch(delivered_at - created_at) / 60) END, 0.9), 1) AS DECIMAL(10,1)) AS p90_minutes
FROM order_header
WHERE created_at IS NOT NULL AND delivered_at IS NOT NULL
GROUP BY year(created_at), month(created_at), day(created_at), store_id
