-- Distinct (driver_id, driver_phone) among export rows with a driver_id.
SELECT DISTINCT driver_id, driver_phone FROM order_export WHERE driver_id IS NOT NULL
