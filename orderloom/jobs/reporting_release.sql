-- Rows and amounts of the strict order totals, the catalogue and all invoice lines with an invoice.
WITH h AS (SELECT DISTINCT order_id, customer_id, order_date FROM order_headers),
l AS (SELECT DISTINCT order_line_id, order_id, quantity, unit_price FROM order_lines),
t AS (
  SELECT h.order_id, h.order_date, h.customer_id, sum(l.quantity * l.unit_price) AS amount
  FROM h LEFT JOIN l ON l.order_id = h.order_id
  GROUP BY h.order_id, h.order_date, h.customer_id
),
bad AS (SELECT DISTINCT order_date FROM t WHERE amount IS NULL OR trunc(amount) > 2147483647 OR trunc(amount) < -2147483648)
SELECT 'ods_orders' AS table_name, count(*) AS row_count, CAST(coalesce(sum(trunc(amount)), 0) AS DECIMAL(38,2)) AS amount_total
FROM t WHERE order_date NOT IN (SELECT order_date FROM bad)
UNION ALL SELECT 'ods_stock_item', count(*), CAST(coalesce(sum(unit_price), 0) AS DECIMAL(38,2)) FROM stock_items
UNION ALL SELECT 'ods_confirmed_delivery_json', count(*), CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(38,2))
FROM invoice_lines JOIN invoices USING (invoice_id)
