-- needs: block_line_profit
SELECT * FROM block_line_profit
