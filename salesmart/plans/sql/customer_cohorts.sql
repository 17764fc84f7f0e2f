-- needs: block_current_orders
WITH active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
    FROM block_current_orders WHERE order_date IS NOT NULL
),
first AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY cohort_month)
SELECT f.cohort_month,
       CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER) AS months_since,
       count(*) AS active_customers,
       s.cohort_size,
       CAST(count(*) AS DOUBLE) / s.cohort_size AS retention
FROM active a JOIN first f ON a.customer_id = f.customer_id
JOIN sizes s ON s.cohort_month = f.cohort_month
GROUP BY f.cohort_month, months_since, s.cohort_size
