-- needs: block_product_dim
SELECT * FROM block_product_dim WHERE category_name IS NULL OR subcategory_name IS NULL
