-- Current version of each order header.
SELECT * FROM order_header
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_date DESC) = 1
