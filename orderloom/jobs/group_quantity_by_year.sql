-- Long form: quantity and distinct lines per order year and bridge group id (unknown ids kept,
-- ungrouped items under a null id), over distinct lines that have a header.
WITH h AS (SELECT DISTINCT order_id, order_date FROM order_headers),
l AS (SELECT DISTINCT order_line_id, order_id, stock_item_id, quantity FROM order_lines)
SELECT CAST(year(h.order_date) AS INTEGER) AS order_year, b.stock_group_id,
       any_value(g.stock_group_name) AS stock_group_name,
       CAST(sum(l.quantity) AS BIGINT) AS quantity,
       CAST(count(DISTINCT l.order_line_id) AS BIGINT) AS lines
FROM l JOIN h ON l.order_id = h.order_id
LEFT JOIN stock_item_groups b ON b.stock_item_id = l.stock_item_id
LEFT JOIN stock_groups g ON g.stock_group_id = b.stock_group_id
GROUP BY 1, 2
