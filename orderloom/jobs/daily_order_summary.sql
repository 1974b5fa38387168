-- Per order day: orders, orders without lines, distinct lines, quantity and exact value.
WITH h AS (SELECT DISTINCT order_id, order_date FROM order_headers),
l AS (SELECT DISTINCT order_line_id, order_id, quantity, unit_price FROM order_lines),
o AS (
  SELECT h.order_id, h.order_date, count(l.order_line_id) AS n, sum(l.quantity) AS q,
         sum(l.quantity * l.unit_price) AS amount
  FROM h LEFT JOIN l ON l.order_id = h.order_id GROUP BY h.order_id, h.order_date
)
SELECT order_date, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE n = 0) AS BIGINT) AS orders_without_lines,
       CAST(sum(n) AS BIGINT) AS lines, CAST(coalesce(sum(q), 0) AS BIGINT) AS quantity,
       CAST(sum(amount) AS DECIMAL(38,2)) AS amount
FROM o GROUP BY order_date
