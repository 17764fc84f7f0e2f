-- needs: block_costed_sales
WITH periods AS (
  SELECT DISTINCT product_id, start_date, end_date, list_price FROM price_history
), flagged AS (
  SELECT *, lag(list_price) OVER (PARTITION BY product_id ORDER BY start_date) IS DISTINCT FROM list_price AS new_run FROM periods
), runs AS (
  SELECT *, count(*) FILTER (new_run) OVER (PARTITION BY product_id ORDER BY start_date ROWS UNBOUNDED PRECEDING) AS run FROM flagged
), run_facts AS (
  SELECT product_id, run, min(start_date) AS period_start, any_value(list_price) AS list_price FROM runs GROUP BY ALL
), sold AS (
  SELECT s.*, (SELECT arg_max(r.run, r.start_date) FROM runs r
    WHERE r.product_id = s.product_id AND r.start_date <= s.order_date
      AND (r.end_date IS NULL OR CAST(s.order_date AS DATE) <= CAST(r.end_date AS DATE))) AS run
  FROM block_costed_sales s
), whole AS (
  SELECT product_id, run, sum(line_total) AS revenue, sum(cost) AS cost FROM sold WHERE run IS NOT NULL GROUP BY ALL
)
SELECT s.product_id, CAST(date_trunc('month', order_date) AS DATE) AS month, f.period_start, f.list_price,
  CAST(f.list_price AS DOUBLE) / nullif(CAST(any_value(b.list_price) AS DOUBLE), 0) - 1 AS price_change,
  CAST(sum(quantity) AS BIGINT) AS units, sum(line_total) AS revenue, sum(s.cost) AS cost,
  CAST(sum(line_total) - sum(s.cost) AS DOUBLE) / nullif(CAST(sum(line_total) AS DOUBLE), 0) AS margin,
  any_value(CAST(w.revenue - w.cost AS DOUBLE) / nullif(CAST(w.revenue AS DOUBLE), 0)) AS previous_margin
FROM sold s
LEFT JOIN run_facts f ON f.product_id = s.product_id AND f.run = s.run
LEFT JOIN run_facts b ON b.product_id = s.product_id AND b.run = s.run - 1
LEFT JOIN whole w ON w.product_id = s.product_id AND w.run = s.run - 1
GROUP BY s.product_id, month, s.run, f.period_start, f.list_price
