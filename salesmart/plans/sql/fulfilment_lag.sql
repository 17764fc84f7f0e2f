-- needs: block_current_orders
SELECT t.name AS territory_name,
       CAST(date_trunc('month', o.order_date) AS DATE) AS order_month,
       count(*) AS order_count,
       avg(date_diff('day', CAST(o.order_date AS DATE), CAST(o.ship_date AS DATE))) AS avg_ship_days,
       CAST(max(date_diff('day', CAST(o.order_date AS DATE), CAST(o.ship_date AS DATE))) AS INTEGER) AS max_ship_days,
       count(*) FILTER (WHERE date_diff('day', CAST(o.order_date AS DATE), CAST(o.ship_date AS DATE)) > 7) AS late_order_count,
       CAST(count(*) FILTER (WHERE date_diff('day', CAST(o.order_date AS DATE), CAST(o.ship_date AS DATE)) > 7) AS DOUBLE)
           / count(*) AS late_share
FROM block_current_orders o LEFT JOIN territory t ON o.territory_id = t.territory_id
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2
