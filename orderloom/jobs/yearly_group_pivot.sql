-- Quantity per order year (2013-2017) and listed stock group; distinct lines with a header,
-- every bridge row linking again; years whose lines reach no listed group keep a row of nulls.
WITH h AS (SELECT DISTINCT order_id, order_date FROM order_headers),
l AS (SELECT DISTINCT order_line_id, order_id, stock_item_id, quantity FROM order_lines),
x AS (
  SELECT year(h.order_date) AS yr, g.stock_group_name AS grp, l.quantity AS q
  FROM l JOIN h ON l.order_id = h.order_id
  LEFT JOIN stock_item_groups b ON b.stock_item_id = l.stock_item_id
  LEFT JOIN stock_groups g ON g.stock_group_id = b.stock_group_id
  WHERE h.order_date >= DATE '2013-01-01' AND h.order_date < DATE '2018-01-01'
)
SELECT CAST(yr AS INTEGER) AS "Years",
  CAST(sum(q) FILTER (WHERE grp = 'T-Shirts') AS BIGINT) AS "T-Shirts",
  CAST(sum(q) FILTER (WHERE grp = 'USB Novelties') AS BIGINT) AS "USB Novelties",
  CAST(sum(q) FILTER (WHERE grp = 'Packaging Materials') AS BIGINT) AS "Packaging Materials",
  CAST(sum(q) FILTER (WHERE grp = 'Clothing') AS BIGINT) AS "Clothing",
  CAST(sum(q) FILTER (WHERE grp = 'Novelty Items') AS BIGINT) AS "Novelty Items",
  CAST(sum(q) FILTER (WHERE grp = 'Furry Footwear') AS BIGINT) AS "Furry Footwear",
  CAST(sum(q) FILTER (WHERE grp = 'Mugs') AS BIGINT) AS "Mugs",
  CAST(sum(q) FILTER (WHERE grp = 'Computing Novelties') AS BIGINT) AS "Computing Novelties",
  CAST(sum(q) FILTER (WHERE grp = 'Toys') AS BIGINT) AS "Toys"
FROM x GROUP BY yr ORDER BY yr
