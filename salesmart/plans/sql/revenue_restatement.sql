-- needs: block_current_orders, block_current_lines
WITH dated AS (
    -- Books of a month close at 00:00 on the 6th of the next month.
    SELECT order_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
        date_trunc('month', order_date) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS closes
    FROM block_current_orders WHERE order_date IS NOT NULL
),
lines AS (
    SELECT d.month, l.line_total AS now, l.modified_date >= d.closes AS changed,
        (SELECT max_by(v.line_total, v.modified_date) FROM order_detail v
         WHERE v.line_id = l.line_id AND v.modified_date < d.closes) AS closed
    FROM block_current_lines l JOIN dated d USING (order_id)
)
SELECT month,
    CAST(coalesce(sum(closed), 0) AS DECIMAL(35,6)) AS closed_revenue,
    CAST(sum(now) AS DECIMAL(35,6)) AS current_revenue,
    count(*) FILTER (closed IS NULL) AS late_lines,
    CAST(coalesce(sum(now) FILTER (closed IS NULL), 0) AS DECIMAL(35,6)) AS late_revenue,
    count(*) FILTER (closed IS NOT NULL AND changed) AS corrected_lines,
    CAST(coalesce(sum(now - closed) FILTER (closed IS NOT NULL AND changed), 0) AS DECIMAL(35,6)) AS correction,
    CASE WHEN coalesce(sum(closed), 0) <> 0 THEN CAST(sum(now) AS DOUBLE) / CAST(sum(closed) AS DOUBLE) - 1 END AS restated_share
FROM lines GROUP BY month
