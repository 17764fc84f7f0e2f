-- needs: block_line_profit
SELECT * FROM block_line_profit WHERE order_id = 46688 ORDER BY order_id
