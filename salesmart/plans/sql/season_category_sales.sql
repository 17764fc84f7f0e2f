-- needs: block_line_profit
WITH s AS (
  SELECT category_name,
         CAST(coalesce(sum(line_total) FILTER (WHERE season = 'Winter'), 0) AS DECIMAL(29,4)) AS winter,
         CAST(coalesce(sum(line_total) FILTER (WHERE season = 'Spring'), 0) AS DECIMAL(29,4)) AS spring,
         CAST(coalesce(sum(line_total) FILTER (WHERE season = 'Summer'), 0) AS DECIMAL(29,4)) AS summer,
         CAST(coalesce(sum(line_total) FILTER (WHERE season = 'Autumn'), 0) AS DECIMAL(29,4)) AS autumn
  FROM block_line_profit GROUP BY category_name)
SELECT *, CAST(winter + spring + summer + autumn AS DECIMAL(29,4)) AS total FROM s
