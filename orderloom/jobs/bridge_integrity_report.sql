-- Findings in the item-to-group bridge: repeated pairs, unknown groups or items, ungrouped items, empty groups.
WITH p AS (SELECT stock_item_id, stock_group_id, count(*) AS n FROM stock_item_groups GROUP BY 1, 2)
SELECT 'repeated_pair' AS issue, stock_item_id, stock_group_id, CAST(n AS BIGINT) AS bridge_rows FROM p WHERE n > 1
UNION ALL
SELECT 'unknown_group', stock_item_id, stock_group_id, CAST(n AS BIGINT) FROM p
WHERE stock_group_id NOT IN (SELECT stock_group_id FROM stock_groups)
UNION ALL
SELECT 'unknown_item', stock_item_id, stock_group_id, CAST(n AS BIGINT) FROM p
WHERE stock_item_id NOT IN (SELECT stock_item_id FROM stock_items)
UNION ALL
SELECT 'item_without_group', stock_item_id, CAST(NULL AS INTEGER), CAST(0 AS BIGINT) FROM stock_items
WHERE stock_item_id NOT IN (SELECT p.stock_item_id FROM p JOIN stock_groups g ON g.stock_group_id = p.stock_group_id)
UNION ALL
SELECT 'group_without_item', CAST(NULL AS BIGINT), stock_group_id, CAST(0 AS BIGINT) FROM stock_groups
WHERE stock_group_id NOT IN (SELECT stock_group_id FROM p)
