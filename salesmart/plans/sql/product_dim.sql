-- needs: block_product_dim
SELECT * FROM block_product_dim
