-- needs: block_costed
SELECT order_id, line_id, line_freight FROM block_costed
