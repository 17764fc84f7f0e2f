-- needs: block_sales_fact
SELECT offer_id, offer_description, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(line_total) AS DECIMAL(29,4)) AS revenue,
       CAST(sum(quantity * unit_price) AS DECIMAL(29,4)) AS list_value,
       CAST(sum(quantity * unit_price) - sum(line_total) AS DECIMAL(29,4)) AS discount_given,
       avg(discount) AS avg_discount
FROM block_sales_fact WHERE line_id IS NOT NULL GROUP BY offer_id, offer_description
