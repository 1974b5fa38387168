-- The line extract without re-extracted copies, orphan lines included.
SELECT DISTINCT order_line_id, order_id, stock_item_id, description, package_type_id, quantity, unit_price,
       tax_rate, picked_quantity, picking_completed_when, last_edited_when
FROM order_lines
