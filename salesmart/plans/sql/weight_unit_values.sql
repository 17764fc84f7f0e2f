SELECT DISTINCT weight_unit FROM product WHERE standard_cost > 0
