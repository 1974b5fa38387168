-- One row per invoice line of invoices dated 2013-01-01: invoice id, date at midnight, exact amount text.
SELECT il.invoice_id AS id, CAST(i.invoice_date AS TIMESTAMP) AS date, CAST(il.quantity * il.unit_price AS VARCHAR) AS value
FROM invoice_lines il JOIN invoices i ON i.invoice_id = il.invoice_id
WHERE i.invoice_date = DATE '2013-01-01'
