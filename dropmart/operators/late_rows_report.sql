-- Export rows on days or orders the loaded headers already cover.
WITH loaded AS (SELECT DISTINCT order_id FROM order_header),
latest AS (SELECT max(CAST(created_at AS DATE)) AS d FROM order_header),
late AS (
    SELECT e.order_id, e.store_id, e.created_at, l.order_id IS NOT NULL AS known
    FROM order_export e LEFT JOIN loaded l ON e.order_id = l.order_id
    WHERE e.order_id IS NOT NULL AND e.created_at IS NOT NULL
      AND (CAST(e.created_at AS DATE) <= (SELECT d FROM latest) OR l.order_id IS NOT NULL)
)
SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
       CAST(day(created_at) AS INTEGER) AS day, store_id, count(*) AS late_rows,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT CASE WHEN known THEN order_id END) AS updated_orders
FROM late
GROUP BY year(created_at), month(created_at), day(created_at), store_id
