-- needs: block_current_orders, block_current_lines
SELECT order_id, order_date, territory_id, subtotal, total_due FROM block_current_orders o
WHERE NOT EXISTS (SELECT 1 FROM block_current_lines l WHERE l.order_id = o.order_id)
