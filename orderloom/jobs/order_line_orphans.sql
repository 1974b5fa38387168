-- Order ids with lines but no header: distinct lines and first/last arrival.
WITH l AS (SELECT DISTINCT order_line_id, order_id, last_edited_when FROM order_lines)
SELECT order_id, CAST(count(*) AS BIGINT) AS lines, min(last_edited_when) AS first_edited, max(last_edited_when) AS last_edited
FROM l WHERE order_id NOT IN (SELECT order_id FROM order_headers) GROUP BY order_id
