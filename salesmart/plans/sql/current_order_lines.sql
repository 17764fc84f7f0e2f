-- needs: block_current_lines
SELECT * FROM block_current_lines
