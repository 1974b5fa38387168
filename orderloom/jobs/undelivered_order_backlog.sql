-- Orders open on each day: placed on or before it, and not delivered on or before it.
WITH h AS (SELECT DISTINCT order_id, order_date FROM order_headers),
l AS (SELECT DISTINCT order_line_id, order_id, quantity, unit_price FROM order_lines),
t AS (SELECT order_id, sum(quantity * unit_price) AS amount FROM l GROUP BY order_id),
i AS (SELECT order_id, CASE WHEN count(*) = count(confirmed_delivery_time) THEN CAST(max(confirmed_delivery_time) AS DATE) END AS delivered
      FROM invoices GROUP BY order_id),
o AS (SELECT h.order_date, coalesce(t.amount, 0) AS amount, coalesce(i.delivered, DATE '9999-01-01') AS delivered
      FROM h LEFT JOIN t USING (order_id) LEFT JOIN i USING (order_id)),
g AS (SELECT order_date, delivered, count(*) AS n, sum(amount) AS amount FROM o GROUP BY ALL),
d AS (SELECT CAST(unnest(generate_series((SELECT min(order_date) FROM h), (SELECT max(order_date) FROM h), INTERVAL 1 DAY)) AS DATE) AS day)
SELECT day AS backlog_date, CAST(coalesce(sum(n), 0) AS BIGINT) AS open_orders, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS open_amount
FROM d LEFT JOIN g ON g.order_date <= day AND g.delivered > day GROUP BY day
