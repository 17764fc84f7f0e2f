WITH stats AS (
  SELECT 'order_header' AS table_name, (SELECT count(*) FROM order_header) AS row_count,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM order_header)) AS distinct_rows,
         (SELECT count(DISTINCT order_id) FROM order_header) AS key_count
  UNION ALL
  SELECT 'order_detail', (SELECT count(*) FROM order_detail),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM order_detail)),
         (SELECT count(DISTINCT line_id) FROM order_detail)
  UNION ALL
  SELECT 'price_history', (SELECT count(*) FROM price_history),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM price_history)),
         (SELECT count(*) FROM (SELECT DISTINCT product_id, start_date FROM price_history))
)
SELECT table_name, row_count, distinct_rows, row_count - distinct_rows AS repeat_rows, key_count,
       distinct_rows - key_count AS superseded_rows
FROM stats
