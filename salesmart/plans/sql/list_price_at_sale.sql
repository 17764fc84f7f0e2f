-- needs: block_current_orders, block_current_lines
WITH sold AS (
  SELECT l.line_id, l.order_id, l.product_id, l.unit_price, o.order_date
  FROM block_current_lines l JOIN block_current_orders o ON l.order_id = o.order_id
  WHERE o.order_date IS NOT NULL
), matched AS (
  SELECT s.*, p.list_price, p.start_date
  FROM sold s LEFT JOIN price_history p
    ON p.product_id = s.product_id AND p.start_date <= s.order_date
   AND (p.end_date IS NULL OR CAST(s.order_date AS DATE) <= CAST(p.end_date AS DATE))
), picked AS (
  SELECT line_id, order_id, product_id, unit_price, arg_max(list_price, start_date) AS list_price
  FROM matched GROUP BY line_id, order_id, product_id, unit_price
)
SELECT *, CASE WHEN list_price IS NULL OR list_price = 0 THEN NULL
               ELSE CAST(unit_price AS DOUBLE) / CAST(list_price AS DOUBLE) END AS price_ratio
FROM picked
