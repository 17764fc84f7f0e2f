-- needs: block_normalized_dim
SELECT product_id, product_name, standard_cost, weight, weight_unit,
       CASE WHEN seat THEN 'Components' ELSE category_name END AS category_name,
       CASE WHEN seat THEN 'Saddles' ELSE subcategory_name END AS subcategory_name,
       CASE WHEN seat THEN 15 ELSE subcategory_id END AS subcategory_id,
       CASE WHEN seat THEN 2 ELSE category_id END AS category_id
FROM (SELECT *, (subcategory_name IS NULL AND lower(product_name) LIKE '%seat%') AS seat
      FROM block_normalized_dim)
