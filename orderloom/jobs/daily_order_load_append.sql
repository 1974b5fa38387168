-- Strict loads called for 2016-01-01, 2016-02-02 (twice) and 2016-02-05, appending each time.
WITH h AS (SELECT DISTINCT order_id, customer_id, order_date FROM order_headers),
l AS (SELECT DISTINCT order_line_id, order_id, quantity, unit_price FROM order_lines),
t AS (
  SELECT h.order_id, h.order_date, h.customer_id, sum(l.quantity * l.unit_price) AS amount
  FROM h LEFT JOIN l ON l.order_id = h.order_id
  GROUP BY h.order_id, h.order_date, h.customer_id
),
bad AS (SELECT DISTINCT order_date FROM t WHERE amount IS NULL OR trunc(amount) > 2147483647 OR trunc(amount) < -2147483648),
calls AS (SELECT * FROM (VALUES (DATE '2016-01-01'), (DATE '2016-02-02'), (DATE '2016-02-02'), (DATE '2016-02-05')) v(d))
SELECT order_id, CAST(order_date AS TIMESTAMP) AS order_date, CAST(trunc(amount) AS INTEGER) AS order_total, customer_id
FROM t JOIN calls ON t.order_date = calls.d
WHERE order_date NOT IN (SELECT order_date FROM bad)
