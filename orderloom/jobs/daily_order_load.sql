-- Strict load of 2016-01-01: the day's order totals truncated to int, or nothing when any
-- order of the day has no priced line or a total outside the int range.
WITH h AS (SELECT DISTINCT order_id, customer_id, order_date FROM order_headers),
l AS (SELECT DISTINCT order_line_id, order_id, quantity, unit_price FROM order_lines),
t AS (
  SELECT h.order_id, h.order_date, h.customer_id, sum(l.quantity * l.unit_price) AS amount
  FROM h LEFT JOIN l ON l.order_id = h.order_id
  GROUP BY h.order_id, h.order_date, h.customer_id
),
bad AS (SELECT DISTINCT order_date FROM t WHERE amount IS NULL OR trunc(amount) > 2147483647 OR trunc(amount) < -2147483648)
SELECT order_id, CAST(order_date AS TIMESTAMP) AS order_date, CAST(trunc(amount) AS INTEGER) AS order_total, customer_id
FROM t WHERE order_date = DATE '2016-01-01' AND order_date NOT IN (SELECT order_date FROM bad)
