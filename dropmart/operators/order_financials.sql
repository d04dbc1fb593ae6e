-- Per order: exact sums over (line, header) pairs, rounded once to cents.
SELECT l.order_id,
       CAST(round(sum(CAST(l.item_price AS DECIMAL(20,2)) * CAST(l.item_quantity AS DECIMAL(10,0))
             * CAST(1 - l.item_discount * 0.01 AS DECIMAL(6,4))
             * CAST(1 - h.order_discount * 0.01 AS DECIMAL(6,4))), 2) AS DECIMAL(38,2)) AS order_turnover,
       CAST(round(sum(CAST(l.item_price AS DECIMAL(20,2))
             * CAST(l.item_quantity - l.item_canceled_quantity AS DECIMAL(10,0))
             * CAST(1 - l.item_discount * 0.01 AS DECIMAL(6,4))
             * CAST(1 - h.order_discount * 0.01 AS DECIMAL(6,4))), 2) AS DECIMAL(38,2)) AS order_revenue
FROM order_line l JOIN order_header h ON l.order_id = h.order_id
GROUP BY l.order_id
