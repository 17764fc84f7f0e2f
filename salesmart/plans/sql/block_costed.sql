-- needs: block_sales_fact, block_clean_dim
SELECT s.*, d.product_name, d.standard_cost, d.weight, d.category_name, d.subcategory_name,
       dayname(s.order_date) AS weekday,
       CAST(d.standard_cost * s.quantity AS DECIMAL(19,4)) AS total_cost,
       CASE WHEN sum(d.weight) OVER (PARTITION BY s.order_id) = 0 THEN CAST(0 AS DECIMAL(19,4))
            ELSE CAST(round(d.weight * s.quantity / sum(d.weight * s.quantity) OVER (PARTITION BY s.order_id)
                            * CAST(s.order_freight AS DOUBLE), 4) AS DECIMAL(19,4)) END AS line_freight,
       CAST(round(s.order_tax * (CAST(s.line_total * 10000 AS HUGEINT) * 10000
                                 // CAST(s.order_subtotal * 10000 AS HUGEINT)), 0) * 0.0001
            AS DECIMAL(19,4)) AS line_tax
FROM block_sales_fact s JOIN block_clean_dim d ON s.product_id = d.product_id
