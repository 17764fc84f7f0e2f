-- needs: block_line_profit
SELECT territory_name, count(DISTINCT order_id) AS order_count, count(*) AS line_count,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(line_total) AS DECIMAL(29,4)) AS revenue,
       CAST(sum(line_freight) AS DECIMAL(29,4)) AS freight, CAST(sum(line_tax) AS DECIMAL(29,4)) AS tax,
       CAST(sum(total_profit) AS DECIMAL(29,4)) AS profit,
       CASE WHEN sum(line_total) = 0 THEN NULL ELSE CAST(sum(total_profit) AS DOUBLE) / CAST(sum(line_total) AS DOUBLE) END AS margin
FROM block_line_profit GROUP BY territory_name
