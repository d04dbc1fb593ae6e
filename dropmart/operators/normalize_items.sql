-- Distinct (item_id, item_title, item_category) among export rows with an item_id.
SELECT DISTINCT item_id, item_title, item_category FROM order_export WHERE item_id IS NOT NULL
