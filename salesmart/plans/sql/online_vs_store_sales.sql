-- needs: block_line_profit, block_current_orders
SELECT o.online_order, p.territory_name, p.season,
       count(DISTINCT p.order_id) AS order_count, count(*) AS line_count,
       CAST(sum(p.quantity) AS BIGINT) AS units, CAST(sum(p.line_total) AS DECIMAL(29,4)) AS revenue,
       CAST(sum(p.total_profit) AS DECIMAL(29,4)) AS profit,
       avg(CAST(p.discount_flag AS DOUBLE)) AS discounted_share,
       CASE WHEN sum(p.line_total) = 0 THEN NULL
            ELSE CAST(sum(p.total_profit) AS DOUBLE) / CAST(sum(p.line_total) AS DOUBLE) END AS margin
FROM block_line_profit p JOIN block_current_orders o ON p.order_id = o.order_id
GROUP BY 1, 2, 3
