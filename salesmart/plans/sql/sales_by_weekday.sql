-- needs: block_line_profit
SELECT season, weekday, count(DISTINCT order_id) AS order_count, count(*) AS line_count,
       CAST(sum(line_total) AS DECIMAL(29,4)) AS revenue, CAST(sum(total_profit) AS DECIMAL(29,4)) AS profit
FROM block_line_profit GROUP BY season, weekday
