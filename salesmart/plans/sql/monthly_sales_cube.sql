-- needs: block_line_profit
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, territory_name, category_name,
       CAST(grouping_id(CAST(date_trunc('month', order_date) AS DATE), territory_name, category_name) AS INTEGER) AS grouping_id,
       count(*) AS line_count, CAST(sum(line_total) AS DECIMAL(29,4)) AS revenue,
       CAST(sum(total_profit) AS DECIMAL(29,4)) AS profit
FROM block_line_profit
GROUP BY CUBE (CAST(date_trunc('month', order_date) AS DATE), territory_name, category_name)
