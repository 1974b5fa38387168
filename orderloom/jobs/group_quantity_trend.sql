-- Least-squares yearly trend of quantity per stock group over 2013-2017 (missing years as 0), projected to 2018.
-- With x = year - 2015 the five x values are -2..2 (sum of squares 10), so the fit has a closed form.
WITH h AS (SELECT DISTINCT order_id, order_date FROM order_headers),
l AS (SELECT DISTINCT order_line_id, order_id, stock_item_id, quantity FROM order_lines),
q AS (
  SELECT b.stock_group_id, year(h.order_date) AS y, sum(l.quantity) AS qty
  FROM l JOIN h ON l.order_id = h.order_id JOIN stock_item_groups b ON b.stock_item_id = l.stock_item_id
  WHERE h.order_date >= DATE '2013-01-01' AND h.order_date < DATE '2018-01-01'
  GROUP BY 1, 2
),
w AS (
  SELECT g.stock_group_id, g.stock_group_name,
         CAST(coalesce(sum(q.qty) FILTER (WHERE q.y = 2013), 0) AS DOUBLE) AS q13,
         CAST(coalesce(sum(q.qty) FILTER (WHERE q.y = 2014), 0) AS DOUBLE) AS q14,
         CAST(coalesce(sum(q.qty) FILTER (WHERE q.y = 2015), 0) AS DOUBLE) AS q15,
         CAST(coalesce(sum(q.qty) FILTER (WHERE q.y = 2016), 0) AS DOUBLE) AS q16,
         CAST(coalesce(sum(q.qty) FILTER (WHERE q.y = 2017), 0) AS DOUBLE) AS q17
  FROM stock_groups g LEFT JOIN q ON q.stock_group_id = g.stock_group_id
  GROUP BY g.stock_group_id, g.stock_group_name
),
f AS (
  SELECT *, (q13 + q14 + q15 + q16 + q17) / 5 AS m, (-2 * q13 - q14 + q16 + 2 * q17) / 10 AS b FROM w
)
SELECT stock_group_id, stock_group_name, b AS slope, m - b * 2015 AS intercept, m + b * 3 AS forecast_2018,
       CASE WHEN (q13 - m) ^ 2 + (q14 - m) ^ 2 + (q15 - m) ^ 2 + (q16 - m) ^ 2 + (q17 - m) ^ 2 > 0 THEN
         1 - ((q13 - (m - 2 * b)) ^ 2 + (q14 - (m - b)) ^ 2 + (q15 - m) ^ 2 + (q16 - (m + b)) ^ 2 + (q17 - (m + 2 * b)) ^ 2)
           / ((q13 - m) ^ 2 + (q14 - m) ^ 2 + (q15 - m) ^ 2 + (q16 - m) ^ 2 + (q17 - m) ^ 2) END AS r_squared
FROM f
