-- needs: block_current_orders, block_current_lines
SELECT s.*, s.quantity * s.standard_cost AS cost FROM (
  SELECT l.line_id, l.product_id, l.quantity, l.unit_price, l.line_total, o.order_date,
    (SELECT arg_max(c.standard_cost, c.start_date) FROM cost_history c
     WHERE c.product_id = l.product_id AND c.start_date <= o.order_date
       AND (c.end_date IS NULL OR CAST(o.order_date AS DATE) <= CAST(c.end_date AS DATE))) AS standard_cost
  FROM block_current_lines l JOIN block_current_orders o ON l.order_id = o.order_id
  WHERE o.order_date IS NOT NULL
) s WHERE standard_cost <> 0
