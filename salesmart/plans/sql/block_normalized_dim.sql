-- needs: block_product_dim
SELECT * REPLACE (
         CASE WHEN weight IS NULL THEN 0.0
              WHEN upper(trim(weight_unit)) = 'G' THEN weight / 454
              WHEN upper(trim(weight_unit)) = 'LB' THEN weight END AS weight,
         'LB' AS weight_unit)
FROM block_product_dim
