-- needs: block_normalized_dim
SELECT * FROM block_normalized_dim
