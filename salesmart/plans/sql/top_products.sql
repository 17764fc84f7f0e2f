-- needs: block_line_profit
WITH per_product AS (
  SELECT territory_name, season, product_id, any_value(product_name) AS product_name,
         CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(line_total) AS DECIMAL(29,4)) AS revenue
  FROM block_line_profit GROUP BY territory_name, season, product_id
), ranked AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY territory_name, season ORDER BY revenue DESC) AS INTEGER) AS rank
  FROM per_product
)
SELECT territory_name, season, rank, product_id, product_name, units, revenue FROM ranked WHERE rank <= 5
