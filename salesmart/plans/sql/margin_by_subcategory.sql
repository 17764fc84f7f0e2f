-- needs: block_line_profit
SELECT category_name, subcategory_name, count(DISTINCT product_id) AS product_count,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(line_total) AS DECIMAL(29,4)) AS revenue,
       CAST(sum(total_cost) AS DECIMAL(29,4)) AS cost, CAST(sum(total_profit) AS DECIMAL(29,4)) AS profit,
       CASE WHEN sum(line_total) = 0 THEN NULL ELSE CAST(sum(total_profit) AS DOUBLE) / CAST(sum(line_total) AS DOUBLE) END AS margin
FROM block_line_profit GROUP BY category_name, subcategory_name
