-- needs: block_costed, block_sales_fact
WITH kept AS (
  SELECT order_id, any_value(order_tax) AS order_tax, CAST(sum(line_tax) AS DECIMAL(29,4)) AS allocated, count(*) AS n
  FROM block_costed GROUP BY order_id
), all_lines AS (
  SELECT order_id, count(*) AS n FROM block_sales_fact WHERE line_id IS NOT NULL GROUP BY order_id
)
SELECT k.order_id, k.order_tax, k.allocated, CAST(k.order_tax - k.allocated AS DECIMAL(30,4)) AS gap,
       a.n - k.n AS dropped_lines
FROM kept k JOIN all_lines a ON k.order_id = a.order_id
