-- Per order header: ordered quantity (distinct lines), invoices that are not credit notes, their quantity,
-- the credit notes' quantity, and how the net invoiced quantity compares with the order.
WITH h AS (SELECT DISTINCT order_id, order_date, customer_id FROM order_headers),
l AS (SELECT DISTINCT order_line_id, order_id, quantity FROM order_lines),
o AS (SELECT order_id, sum(quantity) AS q FROM l GROUP BY order_id),
il AS (SELECT invoice_id, sum(quantity) AS q FROM invoice_lines GROUP BY invoice_id),
inv AS (
  SELECT i.order_id,
         count(*) FILTER (WHERE NOT i.is_credit_note) AS n,
         coalesce(sum(il.q) FILTER (WHERE NOT i.is_credit_note), 0) AS invoiced,
         coalesce(sum(il.q) FILTER (WHERE i.is_credit_note), 0) AS credited
  FROM invoices i LEFT JOIN il ON il.invoice_id = i.invoice_id
  WHERE i.order_id IS NOT NULL GROUP BY i.order_id
)
SELECT h.order_id, h.order_date, h.customer_id, CAST(coalesce(o.q, 0) AS BIGINT) AS ordered_quantity,
       CAST(coalesce(inv.n, 0) AS BIGINT) AS invoices, CAST(coalesce(inv.invoiced, 0) AS BIGINT) AS invoiced_quantity,
       CAST(coalesce(inv.credited, 0) AS BIGINT) AS credited_quantity,
       CASE WHEN coalesce(inv.n, 0) = 0 THEN 'not_invoiced'
            WHEN coalesce(inv.invoiced, 0) + coalesce(inv.credited, 0) < coalesce(o.q, 0) THEN 'short'
            WHEN coalesce(inv.invoiced, 0) + coalesce(inv.credited, 0) = coalesce(o.q, 0) THEN 'exact'
            ELSE 'over' END AS status
FROM h LEFT JOIN o ON o.order_id = h.order_id LEFT JOIN inv ON inv.order_id = h.order_id
