-- The yearly pivot as one compact JSON document rooted at "Order Summary by year 2013-2017";
-- null cells left out; null when the pivot has no rows.
WITH p AS (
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
FROM x GROUP BY yr

)
SELECT CASE WHEN count(*) = 0 THEN NULL ELSE
  '{"Order Summary by year 2013-2017":[' || string_agg('{' || concat_ws(',',
    '"Years":' || CAST("Years" AS VARCHAR),
    CASE WHEN "T-Shirts" IS NOT NULL THEN '"T-Shirts":' || CAST("T-Shirts" AS VARCHAR) END,
    CASE WHEN "USB Novelties" IS NOT NULL THEN '"USB Novelties":' || CAST("USB Novelties" AS VARCHAR) END,
    CASE WHEN "Packaging Materials" IS NOT NULL THEN '"Packaging Materials":' || CAST("Packaging Materials" AS VARCHAR) END,
    CASE WHEN "Clothing" IS NOT NULL THEN '"Clothing":' || CAST("Clothing" AS VARCHAR) END,
    CASE WHEN "Novelty Items" IS NOT NULL THEN '"Novelty Items":' || CAST("Novelty Items" AS VARCHAR) END,
    CASE WHEN "Furry Footwear" IS NOT NULL THEN '"Furry Footwear":' || CAST("Furry Footwear" AS VARCHAR) END,
    CASE WHEN "Mugs" IS NOT NULL THEN '"Mugs":' || CAST("Mugs" AS VARCHAR) END,
    CASE WHEN "Computing Novelties" IS NOT NULL THEN '"Computing Novelties":' || CAST("Computing Novelties" AS VARCHAR) END,
    CASE WHEN "Toys" IS NOT NULL THEN '"Toys":' || CAST("Toys" AS VARCHAR) END) || '}', ',' ORDER BY "Years") || ']}' END AS document
FROM p
