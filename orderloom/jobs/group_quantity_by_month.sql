-- Quantity per calendar month and known stock group over distinct lines with a header.
WITH h AS (SELECT DISTINCT order_id, order_date FROM order_headers),
l AS (SELECT DISTINCT order_line_id, order_id, stock_item_id, quantity FROM order_lines)
SELECT CAST(date_trunc('month', h.order_date) AS DATE) AS order_month, b.stock_group_id,
       CAST(sum(l.quantity) AS BIGINT) AS quantity
FROM l JOIN h ON l.order_id = h.order_id
JOIN stock_item_groups b ON b.stock_item_id = l.stock_item_id
JOIN stock_groups g ON g.stock_group_id = b.stock_group_id
GROUP BY 1, 2
