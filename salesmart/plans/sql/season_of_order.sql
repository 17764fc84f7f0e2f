-- needs: block_current_orders
SELECT order_id, CAST(order_date AS DATE) AS order_date,
       CASE WHEN month(order_date) IN (12, 1, 2) THEN 'Winter' WHEN month(order_date) < 6 THEN 'Spring'
            WHEN month(order_date) < 9 THEN 'Summer' ELSE 'Autumn' END AS season,
       dayname(order_date) AS weekday
FROM block_current_orders
