WITH v AS (SELECT DISTINCT line_id, modified_date, order_id, quantity, line_total FROM order_detail)
SELECT line_id, arg_max(order_id, modified_date) AS order_id, CAST(count(*) AS INTEGER) AS version_count,
       arg_min(quantity, modified_date) AS first_quantity, arg_max(quantity, modified_date) AS last_quantity,
       arg_min(line_total, modified_date) AS first_line_total, arg_max(line_total, modified_date) AS last_line_total,
       CAST(arg_max(line_total, modified_date) - arg_min(line_total, modified_date) AS DECIMAL(26,6)) AS total_change
FROM v GROUP BY line_id HAVING count(*) > 1
