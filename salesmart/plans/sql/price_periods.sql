WITH periods AS (
  SELECT DISTINCT product_id, start_date, end_date, list_price FROM price_history
), flagged AS (
  SELECT *, CASE WHEN lag(list_price) OVER w IS NOT DISTINCT FROM list_price THEN 0 ELSE 1 END AS new_run
  FROM periods WINDOW w AS (PARTITION BY product_id ORDER BY start_date)
), runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY product_id ORDER BY start_date ROWS UNBOUNDED PRECEDING) AS run
  FROM flagged
)
SELECT product_id, any_value(list_price) AS list_price, CAST(min(start_date) AS DATE) AS start_date,
       CAST(arg_max_null(end_date, start_date) AS DATE) AS end_date, CAST(count(*) AS INTEGER) AS period_count
FROM runs GROUP BY product_id, run
