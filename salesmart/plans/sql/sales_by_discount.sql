-- needs: block_line_profit
SELECT discount_flag, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(line_total) AS DECIMAL(29,4)) AS revenue,
       CAST(sum(total_profit) AS DECIMAL(29,4)) AS profit,
       sum(quantity) / count(*) AS avg_quantity, CAST(sum(line_total) AS DOUBLE) / count(*) AS avg_line_total
FROM block_line_profit GROUP BY discount_flag
