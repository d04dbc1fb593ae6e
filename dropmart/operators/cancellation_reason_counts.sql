-- Header rows per store and exact cancellation reason, flagging service errors.
SELECT store_id, order_cancellation_reason, count(*) AS header_rows,
       count(DISTINCT order_id) AS orders, count(canceled_at) AS canceled_rows,
       order_cancellation_reason IN ('Ошибка приложения', 'Проблемы с оплатой') AS service_error
FROM order_header WHERE order_cancellation_reason IS NOT NULL
GROUP BY store_id, order_cancellation_reason
