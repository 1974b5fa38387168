-- Delivered invoices against the date promised for their order, per delivery method and month.
WITH h AS (SELECT order_id, min(expected_delivery_date) AS promised FROM order_headers GROUP BY order_id)
SELECT i.delivery_method_id, CAST(date_trunc('month', i.invoice_date) AS DATE) AS invoice_month, count(*) AS invoices,
       count(*) FILTER (confirmed_delivery_time IS NULL) AS undelivered,
       count(*) FILTER (CAST(confirmed_delivery_time AS DATE) <= promised) AS on_time,
       count(*) FILTER (CAST(confirmed_delivery_time AS DATE) > promised) AS late,
       count(*) FILTER (confirmed_delivery_time IS NOT NULL AND promised IS NULL) AS no_promise
FROM invoices i LEFT JOIN h ON h.order_id = i.order_id GROUP BY 1, 2
