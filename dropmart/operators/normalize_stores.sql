-- Distinct (store_id, store_address) among export rows with a store_id.
SELECT DISTINCT store_id, store_address FROM order_export WHERE store_id IS NOT NULL
