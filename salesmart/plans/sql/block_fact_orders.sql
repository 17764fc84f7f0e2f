-- needs: block_current_orders
SELECT o.order_id,
       CAST(o.order_date AS DATE) AS order_date,
       CASE WHEN month(o.order_date) IN (12, 1, 2) THEN 'Winter'
            WHEN month(o.order_date) < 6 THEN 'Spring'
            WHEN month(o.order_date) < 9 THEN 'Summer'
            ELSE 'Autumn' END AS season,
       o.subtotal AS order_subtotal, o.tax AS order_tax, o.freight AS order_freight,
       o.total_due AS order_total_due, o.territory_id, t.name AS territory_name
FROM block_current_orders o LEFT JOIN territory t ON o.territory_id = t.territory_id
