-- needs: block_product_dim
SELECT product_id, weight AS old_weight, weight_unit AS old_unit, new_weight, 'LB' AS new_unit,
       weight IS DISTINCT FROM new_weight AS changed
FROM (SELECT *, CASE WHEN weight IS NULL THEN 0.0
                     WHEN upper(trim(weight_unit)) = 'G' THEN weight / 454
                     WHEN upper(trim(weight_unit)) = 'LB' THEN weight END AS new_weight
      FROM block_product_dim)
