-- Per customer: orders, delivered orders, stores, first and last creation time.
SELECT user_id, count(DISTINCT order_id) AS orders,
       count(DISTINCT CASE WHEN delivered_at IS NOT NULL THEN order_id END) AS delivered_orders,
       count(DISTINCT store_id) AS stores, min(created_at) AS first_created_at,
       max(created_at) AS last_created_at
FROM order_header WHERE user_id IS NOT NULL GROUP BY user_id
