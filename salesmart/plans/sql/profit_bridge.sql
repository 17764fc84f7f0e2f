-- needs: block_costed_sales
WITH categories AS (
  SELECT p.product_id,
    CASE WHEN s.name IS NULL AND lower(p.name) LIKE '%seat%' THEN 'Components' ELSE c.name END AS category_name
  FROM product p LEFT JOIN subcategory s USING (subcategory_id) LEFT JOIN category c ON c.category_id = s.category_id
), yearly AS (
  SELECT product_id, CAST(year(order_date) AS INTEGER) AS year, CAST(sum(quantity) AS DOUBLE) AS q,
    CAST(sum(quantity * unit_price) AS DOUBLE) AS p, CAST(sum(line_total) AS DOUBLE) AS r, CAST(sum(cost) AS DOUBLE) AS c,
    sum(line_total) - sum(cost) AS profit
  FROM block_costed_sales GROUP BY ALL
), pairs AS (
  SELECT coalesce(a.product_id, b.product_id) AS product_id, coalesce(a.year, b.year + 1) AS year,
    a.profit AS profit, b.profit AS profit_0, a.q <> 0 AND b.q <> 0 AS compared,
    a.q AS q1, b.q AS q0, a.p / a.q AS p1, b.p / b.q AS p0, a.r / a.q AS r1, b.r / b.q AS r0, a.c / a.q AS c1, b.c / b.q AS c0
  FROM yearly a FULL JOIN yearly b ON a.product_id = b.product_id AND a.year = b.year + 1
)
SELECT category_name, year, sum(profit_0) AS previous_profit, sum(profit) AS gross_profit,
  round(coalesce(sum((q1 - q0) * (r0 - c0)) FILTER (compared), 0), 2) AS volume_effect,
  round(coalesce(sum(q1 * (p1 - p0)) FILTER (compared), 0), 2) AS price_effect,
  round(coalesce(sum(q1 * ((p0 - r0) - (p1 - r1))) FILTER (compared), 0), 2) AS discount_effect,
  round(coalesce(sum(q1 * (c0 - c1)) FILTER (compared), 0), 2) AS cost_effect,
  round(coalesce(sum(CAST(coalesce(profit, 0) - coalesce(profit_0, 0) AS DOUBLE)) FILTER (compared IS NOT TRUE), 0), 2) AS range_effect
FROM pairs LEFT JOIN categories USING (product_id)
GROUP BY category_name, year
HAVING count(profit) > 0 AND count(profit_0) > 0
