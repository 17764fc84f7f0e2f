-- needs: block_clean_dim
SELECT * FROM block_clean_dim
