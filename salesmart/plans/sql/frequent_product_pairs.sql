-- needs: block_current_lines
WITH b AS (SELECT DISTINCT order_id, product_id FROM block_current_lines),
n AS (SELECT count(DISTINCT order_id) AS orders FROM b),
m AS (SELECT greatest(2, CAST(ceil(0.001 * orders) AS BIGINT)) AS min_orders FROM n),
items AS (SELECT product_id, count(*) AS item_orders FROM b GROUP BY product_id),
pairs AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS pair_orders
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id
  GROUP BY x.product_id, y.product_id)
SELECT p.product_a, p.product_b, p.pair_orders,
       p.pair_orders / n.orders AS support,
       p.pair_orders / ia.item_orders AS confidence,
       (p.pair_orders / ia.item_orders) / (ib.item_orders / n.orders) AS lift
FROM pairs p
JOIN items ia ON ia.product_id = p.product_a
JOIN items ib ON ib.product_id = p.product_b
CROSS JOIN n CROSS JOIN m
WHERE p.pair_orders >= m.min_orders
