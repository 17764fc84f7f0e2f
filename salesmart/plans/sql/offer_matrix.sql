-- needs: block_sales_fact
SELECT DISTINCT quantity, offer_id, offer_description, discount
FROM block_sales_fact
ORDER BY offer_id NULLS FIRST, quantity NULLS FIRST
