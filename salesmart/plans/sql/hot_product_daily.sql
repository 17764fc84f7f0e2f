-- needs: block_current_orders, block_current_lines
SELECT CAST(o.order_date AS DATE) AS order_date, t.name AS territory_name, count(*) AS line_count,
       CAST(sum(l.quantity) AS BIGINT) AS units, CAST(sum(l.line_total) AS DECIMAL(35,6)) AS revenue
FROM block_current_lines l JOIN block_current_orders o ON l.order_id = o.order_id
LEFT JOIN territory t ON o.territory_id = t.territory_id
WHERE l.product_id = 1007 AND o.order_date IS NOT NULL
GROUP BY CAST(o.order_date AS DATE), t.name
