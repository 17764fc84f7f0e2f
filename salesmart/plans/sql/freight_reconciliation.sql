-- needs: block_costed
SELECT order_id, order_freight, CAST(sum(line_freight) AS DECIMAL(29,4)) AS allocated,
       count(*) FILTER (WHERE line_freight IS NULL) AS null_lines,
       CAST(order_freight - sum(line_freight) AS DECIMAL(30,4)) AS gap
FROM block_costed GROUP BY order_id, order_freight
