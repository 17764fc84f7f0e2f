-- needs: block_current_orders, block_repaired_lines
SELECT * FROM (
  SELECT l.line_id, l.order_id, CAST(d.order_date AS DATE) AS order_date, l.offer_id, l.quantity, l.discount,
    list_filter([
      CASE WHEN l.quantity < o.min_qty OR l.quantity > o.max_qty THEN 'quantity' END,
      CASE WHEN CAST(d.order_date AS DATE) NOT BETWEEN CAST(o.start_date AS DATE) AND CAST(o.end_date AS DATE) THEN 'date' END,
      CASE WHEN round(l.discount, 4) <> round(o.discount_pct, 4) THEN 'discount' END
    ], lambda t: t IS NOT NULL) AS broken_terms
  FROM block_repaired_lines l JOIN offer o USING (offer_id) LEFT JOIN block_current_orders d ON d.order_id = l.order_id
) WHERE len(broken_terms) > 0
