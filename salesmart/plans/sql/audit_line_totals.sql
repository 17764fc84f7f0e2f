-- needs: block_sales_fact
SELECT DISTINCT CASE WHEN r = 0 THEN 0.0 ELSE r END AS residual
FROM (SELECT round(CAST(line_total AS DOUBLE) - quantity * CAST(unit_price AS DOUBLE) * (1 - discount), 0) AS r
      FROM block_sales_fact)
