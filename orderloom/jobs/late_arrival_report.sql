-- Per order day: orders and lines last edited on or after the order day plus 8 days.
WITH h AS (SELECT DISTINCT order_id, order_date, last_edited_when FROM order_headers),
l AS (SELECT DISTINCT order_line_id, order_id, last_edited_when FROM order_lines),
o AS (
  SELECT h.order_id, h.order_date, h.last_edited_when >= CAST(h.order_date + INTERVAL 8 DAY AS TIMESTAMP) AS late,
         count(l.order_line_id) AS n,
         count(*) FILTER (WHERE l.last_edited_when >= CAST(h.order_date + INTERVAL 8 DAY AS TIMESTAMP)) AS late_n
  FROM h LEFT JOIN l ON l.order_id = h.order_id GROUP BY ALL
)
SELECT order_date, CAST(count(*) AS BIGINT) AS orders, CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_orders,
       CAST(sum(n) AS BIGINT) AS lines, CAST(sum(late_n) AS BIGINT) AS late_lines
FROM o GROUP BY order_date
