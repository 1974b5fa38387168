-- The one-day delivery load for each distinct day on which customer 1 had a confirmed delivery.
WITH days AS (
  SELECT DISTINCT CAST(confirmed_delivery_time AS DATE) AS d FROM invoices
  WHERE customer_id = 1 AND confirmed_delivery_time IS NOT NULL
)
SELECT il.invoice_id AS id, CAST(i.invoice_date AS TIMESTAMP) AS date, CAST(il.quantity * il.unit_price AS VARCHAR) AS value
FROM invoice_lines il JOIN invoices i ON i.invoice_id = il.invoice_id
WHERE i.invoice_date IN (SELECT d FROM days)
