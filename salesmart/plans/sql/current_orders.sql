-- needs: block_current_orders
SELECT * FROM block_current_orders
