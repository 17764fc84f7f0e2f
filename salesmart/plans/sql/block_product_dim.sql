SELECT p.product_id, replace(p.name, ',', '--') AS product_name, p.standard_cost, p.weight, p.weight_unit,
       c.name AS category_name, s.name AS subcategory_name, p.subcategory_id, s.category_id
FROM product p
LEFT JOIN subcategory s ON p.subcategory_id = s.subcategory_id
LEFT JOIN category c ON s.category_id = c.category_id
WHERE p.standard_cost > 0
