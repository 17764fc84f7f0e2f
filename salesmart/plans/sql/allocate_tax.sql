-- needs: block_costed
SELECT order_id, line_id, line_tax FROM block_costed
