SELECT product_id, list_price, CAST(min(start_date) AS DATE) AS start_date, CAST(max(end_date) AS DATE) AS end_date
FROM price_history GROUP BY product_id, list_price
