-- needs: block_costed
SELECT order_id, order_date, season, weekday, product_id, discount, offer_id, offer_description, quantity,
       discount_flag, line_total, total_cost, territory_name, product_name, category_name, subcategory_name,
       line_freight, line_tax,
       CAST(line_total + line_freight + line_tax AS DECIMAL(19,4)) AS total_sale,
       CAST(line_total + line_freight + line_tax - total_cost AS DECIMAL(19,4)) AS total_profit
FROM block_costed
