-- Headers and lines the inner-join marts drop, by issue.
SELECT 'header_without_line' AS issue, count(*) AS rows, count(DISTINCT order_id) AS orders
FROM order_header h WHERE NOT EXISTS (SELECT 1 FROM order_line l WHERE l.order_id = h.order_id)
UNION ALL
SELECT 'header_without_store', count(*), count(DISTINCT order_id)
FROM order_header h WHERE NOT EXISTS (SELECT 1 FROM store_address s WHERE s.store_id = h.store_id)
UNION ALL
SELECT 'line_without_header', count(*), count(DISTINCT order_id)
FROM order_line l WHERE NOT EXISTS (SELECT 1 FROM order_header h WHERE h.order_id = l.order_id)
UNION ALL
SELECT 'line_without_item', count(*), count(DISTINCT order_id)
FROM order_line l WHERE NOT EXISTS (SELECT 1 FROM catalog_item i WHERE i.item_id = l.item_id)
