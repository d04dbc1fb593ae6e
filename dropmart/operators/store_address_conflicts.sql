-- Stores with several address rows and the distinct cities among them.
SELECT store_id, count(*) AS address_rows,
       count(DISTINCT trim(split_part(store_address, ',', 2), ' ')) AS cities
FROM store_address GROUP BY store_id HAVING count(*) >= 2
