-- needs: block_current_orders, block_current_lines
WITH sums AS (SELECT order_id, sum(line_total) AS s FROM block_current_lines GROUP BY order_id),
checked AS (
  SELECT o.order_id, o.subtotal, CAST(coalesce(round(s.s, 4), 0) AS DECIMAL(29,4)) AS line_sum,
         CAST(o.total_due - (o.subtotal + o.tax + o.freight) AS DECIMAL(21,4)) AS due_gap
  FROM block_current_orders o LEFT JOIN sums s ON o.order_id = s.order_id)
SELECT order_id, subtotal, line_sum, due_gap, CAST(subtotal - line_sum AS DECIMAL(30,4)) AS subtotal_gap
FROM checked WHERE due_gap <> 0 OR subtotal <> line_sum
