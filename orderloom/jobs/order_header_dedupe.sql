-- The header extract without re-extracted copies.
SELECT DISTINCT order_id, customer_id, salesperson_person_id, order_date, expected_delivery_date,
       customer_purchase_order_number, is_undersupply_backordered, comments, picking_completed_when, last_edited_when
FROM order_headers
