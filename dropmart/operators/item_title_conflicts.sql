-- Catalog items with several rows, their distinct titles and categories.
SELECT item_id, count(*) AS item_rows, count(DISTINCT item_title) AS titles,
       count(DISTINCT item_category) AS categories
FROM catalog_item GROUP BY item_id HAVING count(*) >= 2
