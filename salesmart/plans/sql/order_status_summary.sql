-- needs: block_current_orders
SELECT status, CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS order_count,
       count(*) / sum(count(*)) OVER (PARTITION BY date_trunc('month', order_date)) AS month_share,
       CAST(sum(total_due) AS DECIMAL(29,4)) AS amount_due,
       avg(date_diff('day', CAST(order_date AS DATE), CAST(ship_date AS DATE))) AS avg_days_to_ship,
       CAST(max(date_diff('day', CAST(order_date AS DATE), CAST(ship_date AS DATE))) AS INTEGER) AS max_days_to_ship
FROM block_current_orders
GROUP BY status, date_trunc('month', order_date)
