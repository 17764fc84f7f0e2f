-- needs: block_current_orders
SELECT territory_id, count(*) AS order_count, CAST(sum(subtotal) AS DECIMAL(29,4)) AS revenue
FROM block_current_orders o
WHERE NOT EXISTS (SELECT 1 FROM territory t WHERE t.territory_id = o.territory_id)
GROUP BY territory_id
