SELECT * FROM product WHERE product_id > 513 AND product_id < 523
