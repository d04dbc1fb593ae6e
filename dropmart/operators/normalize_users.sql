-- Distinct (user_id, user_phone) among export rows with a user_id.
SELECT DISTINCT user_id, user_phone FROM order_export WHERE user_id IS NOT NULL
