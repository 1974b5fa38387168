-- Orders whose total over all lines differs from that over the lines edited by the end of the order day.
WITH h AS (SELECT DISTINCT order_id, order_date FROM order_headers),
l AS (SELECT DISTINCT order_line_id, order_id, quantity, unit_price, last_edited_when FROM order_lines),
t AS (SELECT order_id, order_date,
             CAST(sum(quantity * unit_price) FILTER (last_edited_when < order_date + INTERVAL 1 DAY) AS DECIMAL(38,2)) AS loaded_total,
             CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS current_total,
             count(*) FILTER (last_edited_when >= order_date + INTERVAL 1 DAY) AS late_lines
      FROM l JOIN h USING (order_id) GROUP BY ALL)
SELECT * FROM t WHERE loaded_total IS DISTINCT FROM current_total
