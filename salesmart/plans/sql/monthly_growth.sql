-- needs: block_sales_fact
WITH m AS (
  SELECT territory_name, CAST(date_trunc('month', order_date) AS DATE) AS month,
         CAST(sum(line_total) AS DECIMAL(29,4)) AS revenue
  FROM block_sales_fact WHERE order_date IS NOT NULL AND line_id IS NOT NULL
  GROUP BY territory_name, date_trunc('month', order_date))
SELECT c.territory_name, c.month, c.revenue, pm.revenue AS prev_month_revenue, py.revenue AS prev_year_revenue,
       CASE WHEN pm.revenue IS NULL OR pm.revenue = 0 THEN NULL
            ELSE CAST(c.revenue AS DOUBLE) / CAST(pm.revenue AS DOUBLE) - 1 END AS mom_growth,
       CASE WHEN py.revenue IS NULL OR py.revenue = 0 THEN NULL
            ELSE CAST(c.revenue AS DOUBLE) / CAST(py.revenue AS DOUBLE) - 1 END AS yoy_growth
FROM m c
LEFT JOIN m pm ON c.territory_name IS NOT DISTINCT FROM pm.territory_name AND pm.month = c.month - INTERVAL 1 MONTH
LEFT JOIN m py ON c.territory_name IS NOT DISTINCT FROM py.territory_name AND py.month = c.month - INTERVAL 12 MONTH
