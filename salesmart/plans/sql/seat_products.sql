-- needs: block_product_dim
SELECT * FROM block_product_dim WHERE lower(product_name) LIKE '%seat%'
