-- Largest quantity ordered of each item in the lead_time_days days that end on a day with orders.
WITH h AS (SELECT DISTINCT order_id, order_date FROM order_headers),
l AS (SELECT DISTINCT order_line_id, order_id, stock_item_id, quantity FROM order_lines),
d AS (SELECT stock_item_id, order_date, sum(quantity) AS quantity FROM l JOIN h USING (order_id) GROUP BY ALL),
i AS (SELECT DISTINCT stock_item_id, greatest(lead_time_days, 1) AS lead_days FROM stock_items),
w AS (SELECT e.stock_item_id, i.lead_days, e.order_date, sum(b.quantity) AS demand
      FROM d e JOIN i USING (stock_item_id)
      JOIN d b ON b.stock_item_id = e.stock_item_id AND b.order_date BETWEEN e.order_date - CAST(i.lead_days - 1 AS INTEGER) AND e.order_date
      GROUP BY ALL),
p AS (SELECT stock_item_id, lead_days, max(demand) AS peak, arg_min(order_date, (-demand, order_date)) AS day FROM w GROUP BY ALL)
SELECT s.stock_item_id, s.lead_time_days, CAST(coalesce(p.peak, 0) AS BIGINT) AS peak_quantity, p.day AS peak_date
FROM stock_items s LEFT JOIN p ON p.stock_item_id = s.stock_item_id AND p.lead_days = greatest(s.lead_time_days, 1)
