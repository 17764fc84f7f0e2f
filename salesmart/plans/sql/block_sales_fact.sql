-- needs: block_fact_orders, block_repaired_lines
SELECT o.order_id, o.order_date, o.season, l.line_id, l.quantity, l.product_id, l.offer_id,
       f.description AS offer_description, l.unit_price, l.discount,
       CAST(CASE WHEN l.discount = 0 THEN 0 ELSE 1 END AS TINYINT) AS discount_flag,
       CAST(round(l.line_total, 4) AS DECIMAL(19,4)) AS line_total,
       o.order_subtotal, o.order_tax, o.order_freight, o.order_total_due, o.territory_id, o.territory_name
FROM block_fact_orders o
LEFT JOIN block_repaired_lines l ON o.order_id = l.order_id
LEFT JOIN offer f ON l.offer_id = f.offer_id
