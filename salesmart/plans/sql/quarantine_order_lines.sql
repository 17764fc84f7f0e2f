-- needs: block_current_lines
SELECT line_id, order_id, product_id, offer_id, quantity, line_total, reasons
FROM (
  SELECT l.*, list_filter([
      CASE WHEN NOT EXISTS (SELECT 1 FROM order_header h WHERE h.order_id = l.order_id) THEN 'unknown_order' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM product p WHERE p.product_id = l.product_id) THEN 'unknown_product' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM offer f WHERE f.offer_id = l.offer_id) THEN 'unknown_offer' END,
      CASE WHEN l.quantity <= 0 THEN 'bad_quantity' END,
      CASE WHEN l.discount < 0 OR l.discount >= 1 THEN 'bad_discount' END,
      CASE WHEN round(CAST(l.line_total AS DOUBLE) - l.quantity * CAST(l.unit_price AS DOUBLE) * (1 - l.discount), 0) <> 0
           THEN 'bad_total' END], lambda x: x IS NOT NULL) AS reasons
  FROM block_current_lines l)
WHERE len(reasons) > 0
