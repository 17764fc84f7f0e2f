-- needs: block_repaired_lines
SELECT * FROM block_repaired_lines
