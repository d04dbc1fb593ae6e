-- Most distinct orders under way at one moment of each day with a started delivery, and the first such moment.
WITH h AS (
    SELECT order_id, store_id, delivery_started_at, delivered_at, canceled_at FROM order_header
    WHERE order_id NOT IN (SELECT order_id FROM order_export WHERE order_id IS NOT NULL)
    UNION ALL
    SELECT DISTINCT order_id, store_id, delivery_started_at, delivered_at, canceled_at FROM order_export WHERE order_id IS NOT NULL
),
t AS (
    SELECT store_id, order_id, delivery_started_at AS s, coalesce(delivered_at, canceled_at) AS e FROM h
    WHERE store_id IS NOT NULL AND coalesce(delivered_at, canceled_at) > delivery_started_at
),
days AS (SELECT DISTINCT store_id, CAST(s AS DATE) AS day FROM t),
moments AS (
    SELECT store_id, day, CAST(day AS TIMESTAMP) AS m FROM days
    UNION
    SELECT store_id, CAST(s AS DATE), s FROM t
),
counted AS (
    SELECT moments.store_id, day, m, count(DISTINCT order_id) AS n
    FROM moments JOIN t ON t.store_id = moments.store_id AND s <= m AND m < e
    GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY store_id, day ORDER BY n DESC, m) AS place FROM counted)
SELECT store_id, day, n AS peak_deliveries, m AS peak_at FROM ranked WHERE place = 1
