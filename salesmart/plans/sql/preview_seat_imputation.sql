-- needs: block_product_dim
SELECT product_id, product_name, subcategory_id AS old_subcategory_id, category_id AS old_category_id,
       15 AS new_subcategory_id, 2 AS new_category_id
FROM block_product_dim WHERE subcategory_name IS NULL AND lower(product_name) LIKE '%seat%'
