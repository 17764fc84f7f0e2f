-- needs: block_sales_fact
SELECT * FROM block_sales_fact
