-- needs: block_sales_fact, block_clean_dim
SELECT s.order_id, sum(d.weight) AS weight_sum, sum(d.weight * s.quantity) AS weighted_qty_sum,
       count(*) AS line_count
FROM block_sales_fact s JOIN block_clean_dim d ON s.product_id = d.product_id
GROUP BY s.order_id
