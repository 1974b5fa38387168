-- Items with lines (distinct, with a header) and no bridge row to a known group.
WITH h AS (SELECT DISTINCT order_id FROM order_headers),
l AS (SELECT DISTINCT order_line_id, order_id, stock_item_id, quantity FROM order_lines)
SELECT l.stock_item_id, CAST(count(*) AS BIGINT) AS lines, CAST(sum(l.quantity) AS BIGINT) AS quantity
FROM l JOIN h ON l.order_id = h.order_id
WHERE l.stock_item_id NOT IN (
  SELECT b.stock_item_id FROM stock_item_groups b JOIN stock_groups g ON g.stock_group_id = b.stock_group_id)
GROUP BY 1
