-- Strict totals of every day after the window, lenient totals of 2016-02-03 to 2016-02-10, nothing earlier;
-- the strict totals of all days where a total in the window can't be stored.
WITH h AS (SELECT DISTINCT order_id, customer_id, order_date FROM order_headers),
l AS (SELECT DISTINCT order_line_id, order_id, quantity, unit_price FROM order_lines),
t AS (SELECT h.*, sum(l.quantity * l.unit_price) AS amount, order_date BETWEEN DATE '2016-02-03' AND DATE '2016-02-10' AS in_window
      FROM h LEFT JOIN l ON l.order_id = h.order_id GROUP BY ALL),
c AS (SELECT *, coalesce(abs(trunc(amount)) > 2147483647 AND trunc(amount) <> -2147483648, false) AS too_large FROM t),
refused AS (SELECT bool_or(too_large) AS refused FROM c WHERE in_window),
strict AS (SELECT * FROM c WHERE order_date NOT IN (SELECT order_date FROM c WHERE too_large OR amount IS NULL)),
result AS (SELECT * FROM strict WHERE (SELECT refused FROM refused) OR order_date > DATE '2016-02-10'
           UNION ALL SELECT * FROM c WHERE in_window AND NOT (SELECT refused FROM refused))
SELECT order_id, CAST(order_date AS TIMESTAMP) AS order_date, CAST(trunc(coalesce(amount, 0)) AS INTEGER) AS order_total, customer_id FROM result
