-- Orders with two or more header rows and their line x header fan-out.
SELECT h.order_id, h.header_rows, h.couriers,
       CAST(coalesce(l.line_rows, 0) AS BIGINT) AS line_rows,
       CAST(h.header_rows * coalesce(l.line_rows, 0) AS BIGINT) AS joined_rows
FROM (SELECT order_id, count(*) AS header_rows, count(DISTINCT driver_id) AS couriers
      FROM order_header GROUP BY order_id HAVING count(*) >= 2) AS h
LEFT JOIN (SELECT order_id, count(*) AS line_rows FROM order_line GROUP BY order_id) AS l
  ON h.order_id = l.order_id
