-- The export's 25 load columns cast to their declared types.
SELECT CAST(order_id AS BIGINT) AS order_id, CAST(user_id AS BIGINT) AS user_id,
       CAST(user_phone AS VARCHAR) AS user_phone, CAST(driver_id AS BIGINT) AS driver_id,
       CAST(driver_phone AS VARCHAR) AS driver_phone, CAST(store_id AS BIGINT) AS store_id,
       CAST(store_address AS VARCHAR) AS store_address, CAST(created_at AS TIMESTAMP) AS created_at,
       CAST(address_text AS VARCHAR) AS address_text, CAST(paid_at AS TIMESTAMP) AS paid_at,
       CAST(delivery_started_at AS TIMESTAMP) AS delivery_started_at,
       CAST(delivered_at AS TIMESTAMP) AS delivered_at, CAST(canceled_at AS TIMESTAMP) AS canceled_at,
       CAST(payment_type AS VARCHAR) AS payment_type,
       CAST(order_discount AS DECIMAL(5,2)) AS order_discount,
       CAST(order_cancellation_reason AS VARCHAR) AS order_cancellation_reason,
       CAST(delivery_cost AS DECIMAL(10,2)) AS delivery_cost, CAST(item_id AS BIGINT) AS item_id,
       CAST(item_title AS VARCHAR) AS item_title, CAST(item_category AS VARCHAR) AS item_category,
       CAST(item_quantity AS BIGINT) AS item_quantity, CAST(item_price AS DECIMAL(10,2)) AS item_price,
       CAST(item_discount AS DECIMAL(5,2)) AS item_discount,
       CAST(item_canceled_quantity AS BIGINT) AS item_canceled_quantity,
       CAST(item_replaced_id AS BIGINT) AS item_replaced_id
FROM order_export
