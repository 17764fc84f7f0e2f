-- Current version of each order line.
SELECT * FROM order_detail
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY modified_date DESC) = 1
