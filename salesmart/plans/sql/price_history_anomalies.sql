WITH p AS (
  SELECT product_id, start_date, any_value(end_date) AS end_date, count(*) AS copies
  FROM price_history GROUP BY product_id, start_date
), n AS (
  SELECT *, lead(start_date) OVER (PARTITION BY product_id ORDER BY start_date) AS nxt FROM p
), d AS (
  SELECT *, CAST(CAST(nxt AS DATE) - CAST(end_date AS DATE) AS INTEGER) AS dd FROM n
)
SELECT product_id, start_date, 'repeat' AS issue, CAST(NULL AS INTEGER) AS detail_days FROM d WHERE copies > 1
UNION ALL SELECT product_id, start_date, 'inverted', NULL FROM d WHERE end_date < start_date
UNION ALL SELECT product_id, start_date, 'overlap', dd FROM d
  WHERE nxt IS NOT NULL AND (end_date IS NULL OR end_date >= nxt)
UNION ALL SELECT product_id, start_date, 'gap', dd FROM d WHERE nxt IS NOT NULL AND dd > 1
