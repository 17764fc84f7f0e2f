-- needs: block_current_orders, block_current_lines
WITH sold AS (
  SELECT l.product_id, l.quantity, t.name AS territory,
    CASE WHEN month(o.order_date) IN (12, 1, 2) THEN 'Winter' WHEN month(o.order_date) < 6 THEN 'Spring'
         WHEN month(o.order_date) < 9 THEN 'Summer' ELSE 'Autumn' END AS season
  FROM block_current_lines l JOIN block_current_orders o ON l.order_id = o.order_id LEFT JOIN territory t USING (territory_id)
), cells AS (
  SELECT 'territory' AS factor, territory AS level, product_id, quantity FROM sold
  UNION ALL SELECT 'season', season, product_id, quantity FROM sold
), levels AS (SELECT factor, level, sum(quantity) AS level_units FROM cells GROUP BY ALL
), products AS (SELECT product_id, sum(quantity) AS product_units FROM sold GROUP BY ALL
), met AS (SELECT factor, level, product_id, count(*) AS line_count, sum(quantity) AS units FROM cells GROUP BY ALL
), grid AS (
  SELECT l.factor, l.level, p.product_id, coalesce(m.line_count, 0) AS line_count, CAST(coalesce(m.units, 0) AS BIGINT) AS units,
    CAST(product_units AS DOUBLE) * level_units / (SELECT sum(quantity) FROM sold) AS expected_units
  FROM levels l CROSS JOIN products p
  LEFT JOIN met m ON m.factor = l.factor AND m.level IS NOT DISTINCT FROM l.level AND m.product_id = p.product_id
)
SELECT *, units / nullif(expected_units, 0) AS affinity FROM grid
