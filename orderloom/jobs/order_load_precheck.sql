-- Per order day: orders, those without a priced line, those outside the int range, and whether a strict load passes.
WITH h AS (SELECT DISTINCT order_id, customer_id, order_date FROM order_headers),
l AS (SELECT DISTINCT order_line_id, order_id, quantity, unit_price FROM order_lines),
t AS (
  SELECT h.order_id, h.order_date, h.customer_id, sum(l.quantity * l.unit_price) AS amount
  FROM h LEFT JOIN l ON l.order_id = h.order_id
  GROUP BY h.order_id, h.order_date, h.customer_id
)
SELECT order_date, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS orders_without_total,
       CAST(count(*) FILTER (WHERE trunc(amount) > 2147483647 OR trunc(amount) < -2147483648) AS BIGINT) AS orders_out_of_range,
       count(*) FILTER (WHERE amount IS NULL OR trunc(amount) > 2147483647 OR trunc(amount) < -2147483648) = 0 AS would_load
FROM t GROUP BY order_date
