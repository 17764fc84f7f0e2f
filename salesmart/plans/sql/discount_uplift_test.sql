-- needs: block_line_profit
WITH g AS (
  SELECT subcategory_name,
         count(*) FILTER (WHERE discount_flag = 0) AS n0, count(*) FILTER (WHERE discount_flag = 1) AS n1,
         avg(quantity) FILTER (WHERE discount_flag = 0) AS mean0, avg(quantity) FILTER (WHERE discount_flag = 1) AS mean1,
         var_samp(quantity) FILTER (WHERE discount_flag = 0) AS var0, var_samp(quantity) FILTER (WHERE discount_flag = 1) AS var1
  FROM block_line_profit GROUP BY subcategory_name)
SELECT subcategory_name, n0, n1, mean0, mean1, var0, var1,
       CASE WHEN mean0 = 0 THEN NULL ELSE mean1 / mean0 END - 1 AS uplift,
       CASE WHEN sqrt(var0 / n0 + var1 / n1) IS NULL OR sqrt(var0 / n0 + var1 / n1) = 0 THEN NULL
            ELSE (mean1 - mean0) / sqrt(var0 / n0 + var1 / n1) END AS t_stat
FROM g WHERE n0 > 0 AND n1 > 0
