-- needs: block_sales_fact
WITH daily AS (
  SELECT territory_name, order_date, CAST(sum(line_total) AS DECIMAL(29,4)) AS revenue
  FROM block_sales_fact WHERE order_date IS NOT NULL AND line_id IS NOT NULL
  GROUP BY territory_name, order_date)
SELECT *, CAST(sum(revenue) OVER (PARTITION BY territory_name ORDER BY order_date ROWS UNBOUNDED PRECEDING)
               AS DECIMAL(38,4)) AS running_revenue
FROM daily
