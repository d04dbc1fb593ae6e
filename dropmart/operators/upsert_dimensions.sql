-- Distinct unions of the loaded entity tables with the batch's entities.
SELECT 'users' AS entity, user_id AS id, user_phone AS attr1, CAST(NULL AS VARCHAR) AS attr2
FROM (SELECT user_id, user_phone FROM customer_phone
      UNION SELECT user_id, user_phone FROM order_export) AS u WHERE user_id IS NOT NULL
UNION ALL
SELECT 'drivers', driver_id, driver_phone, NULL
FROM (SELECT driver_id, driver_phone FROM courier_phone
      UNION SELECT driver_id, driver_phone FROM order_export) AS d WHERE driver_id IS NOT NULL
UNION ALL
SELECT 'store', store_id, store_address, NULL
FROM (SELECT store_id, store_address FROM store_address
      UNION SELECT store_id, store_address FROM order_export) AS s WHERE store_id IS NOT NULL
UNION ALL
SELECT 'item', item_id, item_title, item_category
FROM (SELECT item_id, item_title, item_category FROM catalog_item
      UNION SELECT item_id, item_title, item_category FROM order_export) AS i WHERE item_id IS NOT NULL
