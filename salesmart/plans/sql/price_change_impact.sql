-- needs: block_current_orders, block_current_lines
WITH periods AS (
    SELECT DISTINCT product_id, start_date, list_price FROM price_history
),
changes AS (
    SELECT product_id, CAST(start_date AS DATE) AS change_date, old_price, list_price AS new_price
    FROM (SELECT product_id, start_date, list_price,
                 lag(list_price) OVER (PARTITION BY product_id ORDER BY start_date) AS old_price
          FROM periods) p
    WHERE old_price IS NOT NULL AND old_price <> list_price
),
daily AS (
    SELECT l.product_id, CAST(o.order_date AS DATE) AS day, sum(l.quantity) AS units
    FROM block_current_lines l JOIN block_current_orders o ON l.order_id = o.order_id
    WHERE o.order_date IS NOT NULL
    GROUP BY 1, 2
),
known AS (
    SELECT CAST(min(order_date) AS DATE) AS first_day, CAST(max(order_date) AS DATE) AS last_day
    FROM block_current_orders
),
sums AS (
    SELECT c.product_id, c.change_date, c.old_price, c.new_price,
           coalesce(sum(d.units) FILTER (WHERE d.day < c.change_date), 0) AS units_before,
           coalesce(sum(d.units) FILTER (WHERE d.day >= c.change_date), 0) AS units_after
    FROM changes c
    LEFT JOIN daily d ON d.product_id = c.product_id
                     AND d.day >= CAST(c.change_date - INTERVAL 28 DAY AS DATE)
                     AND d.day < CAST(c.change_date + INTERVAL 28 DAY AS DATE)
    GROUP BY 1, 2, 3, 4
),
whole AS (
    SELECT product_id, change_date, old_price, new_price,
           CASE WHEN change_date - INTERVAL 28 DAY >= first_day THEN CAST(units_before AS BIGINT) END AS units_before,
           CASE WHEN change_date + INTERVAL 27 DAY <= last_day THEN CAST(units_after AS BIGINT) END AS units_after
    FROM sums, known
)
SELECT *, CAST(units_after - units_before AS DOUBLE) / nullif(units_before, 0) AS unit_change
FROM whole
