-- Ten items with the largest ordered quantity per order year; ties to the smaller item id.
WITH h AS (SELECT DISTINCT order_id, order_date FROM order_headers),
l AS (SELECT DISTINCT order_line_id, order_id, stock_item_id, quantity FROM order_lines),
s AS (
  SELECT year(h.order_date) AS yr, l.stock_item_id, sum(l.quantity) AS q
  FROM l JOIN h ON l.order_id = h.order_id GROUP BY 1, 2
),
r AS (SELECT yr, stock_item_id, q, row_number() OVER (PARTITION BY yr ORDER BY q DESC, stock_item_id) AS rk FROM s)
SELECT CAST(yr AS INTEGER) AS order_year, CAST(rk AS INTEGER) AS item_rank, stock_item_id,
       CAST(q AS BIGINT) AS quantity
FROM r WHERE rk <= 10
