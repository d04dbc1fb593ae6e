-- City of each address: second comma field without outer spaces; '' or NULL without a comma.
SELECT store_id, store_address,
       trim(split_part(store_address, ',', 2), ' ') AS city,
       CASE WHEN strpos(store_address, ',') > 0 THEN trim(split_part(store_address, ',', 2), ' ') END AS city_or_null
FROM store_address
