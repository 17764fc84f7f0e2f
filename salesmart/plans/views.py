"""The reporting views as SQL, for readers in other sessions.

A lasting view is stored as text, so it can only name what the catalog or
storage keeps. These statements give the same rows as ``marts.line_profit`` and
``history.price_ranges``.
"""

from __future__ import annotations

from salesmart.sources.sinks import current_view

LINE_PROFIT = """
WITH costed AS (
    SELECT f.*, d.product_name, d.standard_cost, d.weight, d.category_name, d.subcategory_name
    FROM {sales_fact} f JOIN {product_dim} d ON f.product_id = d.product_id
),
order_weights AS (
    SELECT order_id, sum(weight) AS weight_sum, sum(weight * quantity) AS weighted_qty_sum
    FROM costed GROUP BY order_id
),
shares AS (
    SELECT c.*,
        CASE WHEN weight_sum = 0 THEN 0
            ELSE CAST(round(weight * quantity / weighted_qty_sum * order_freight, 4) AS DECIMAL(19,4))
        END AS freight_share,
        CASE WHEN order_subtotal = 0 THEN raise_error('zero divisor in column order_subtotal')
            ELSE (line_total * 10000) div order_subtotal
        END AS tax_units
    FROM costed c LEFT JOIN order_weights w ON c.order_id = w.order_id
),
amounts AS (
    SELECT *,
        CAST(freight_share AS DECIMAL(19,4)) AS line_freight,
        CAST(round(order_tax * tax_units, 0) * 0.0001BD AS DECIMAL(19,4)) AS line_tax,
        CAST(standard_cost * quantity AS DECIMAL(19,4)) AS total_cost
    FROM shares
),
sales AS (
    SELECT *, CAST(line_total + line_freight + line_tax AS DECIMAL(19,4)) AS total_sale FROM amounts
)
SELECT order_id, order_date, season, date_format(order_date, 'EEEE') AS weekday, product_id, discount, offer_id,
    offer_description, quantity, discount_flag, line_total, total_cost, territory_name, product_name, category_name,
    subcategory_name, line_freight, line_tax, total_sale, CAST(total_sale - total_cost AS DECIMAL(19,4)) AS total_profit
FROM sales
"""

PRICE_RANGES = """
SELECT product_id, list_price, CAST(min(start_date) AS DATE) AS start_date, CAST(max(end_date) AS DATE) AS end_date
FROM parquet.`{price_history}`
GROUP BY product_id, list_price
"""


def view_statements(price_history: str) -> dict[str, str]:
    """The query of each reporting view; ``price_history`` is the path of the price periods."""
    tables = {name: current_view(name) for name in ("sales_fact", "product_dim")}
    return {"line_profit": LINE_PROFIT.format(**tables), "price_ranges": PRICE_RANGES.format(price_history=price_history)}
