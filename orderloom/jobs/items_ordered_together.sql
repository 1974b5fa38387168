-- Pairs of items in one order, with the orders that hold each and both.
WITH b AS (SELECT DISTINCT order_id, stock_item_id AS item FROM order_lines WHERE order_id IN (SELECT order_id FROM order_headers)),
n AS (SELECT count(DISTINCT order_id) AS orders FROM b),
c AS (SELECT item, count(*) AS orders FROM b GROUP BY item),
p AS (SELECT x.item AS item_a, y.item AS item_b, count(*) AS orders_both FROM b x JOIN b y ON x.order_id = y.order_id AND x.item < y.item GROUP BY ALL)
SELECT item_a, item_b, a.orders AS orders_a, b2.orders AS orders_b, orders_both,
       CAST(orders_both * n.orders AS DOUBLE) / CAST(a.orders * b2.orders AS DOUBLE) AS lift
FROM p JOIN c a ON a.item = item_a JOIN c b2 ON b2.item = item_b CROSS JOIN n
