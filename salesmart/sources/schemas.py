"""Declared schemas of the raw tables and of the derived tables.

Money is ``decimal(19,4)``; line totals of the raw feed keep six decimals.
Timestamps carry no time zone. Every column is nullable: what is guaranteed
to be filled is checked by the jobs that depend on it, not by the schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
RAW_LINE_TOTAL = T.DecimalType(25, 6)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDER_HEADER = _schema(
    ("order_id", T.LongType()),
    ("order_date", TS),
    ("ship_date", TS),
    ("status", T.ByteType()),
    ("online_order", T.BooleanType()),
    ("customer_id", T.LongType()),
    ("territory_id", T.IntegerType()),
    ("subtotal", MONEY),
    ("tax", MONEY),
    ("freight", MONEY),
    ("total_due", MONEY),
    ("comment", T.StringType()),
    ("modified_date", TS),
)

ORDER_DETAIL = _schema(
    ("order_id", T.LongType()),
    ("line_id", T.LongType()),
    ("carrier_tracking_number", T.StringType()),
    ("quantity", T.IntegerType()),
    ("product_id", T.LongType()),
    ("offer_id", T.IntegerType()),
    ("unit_price", MONEY),
    ("discount", T.DoubleType()),
    ("line_total", RAW_LINE_TOTAL),
    ("modified_date", TS),
)

PRODUCT = _schema(
    ("product_id", T.LongType()),
    ("product_number", T.StringType()),
    ("name", T.StringType()),
    ("color", T.StringType()),
    ("standard_cost", MONEY),
    ("list_price", MONEY),
    ("weight", T.DoubleType()),
    ("weight_unit", T.StringType()),
    ("subcategory_id", T.IntegerType()),
    ("sell_start_date", TS),
    ("sell_end_date", TS),
    ("modified_date", TS),
)

PRICE_HISTORY = _schema(
    ("product_id", T.LongType()),
    ("start_date", TS),
    ("end_date", TS),
    ("list_price", MONEY),
    ("modified_date", TS),
)

COST_HISTORY = _schema(
    ("product_id", T.LongType()),
    ("start_date", TS),
    ("end_date", TS),
    ("standard_cost", MONEY),
    ("modified_date", TS),
)

TERRITORY = _schema(
    ("territory_id", T.IntegerType()),
    ("name", T.StringType()),
    ("country_code", T.StringType()),
    ("territory_group", T.StringType()),
    ("modified_date", TS),
)

OFFER = _schema(
    ("offer_id", T.IntegerType()),
    ("description", T.StringType()),
    ("discount_pct", T.DoubleType()),
    ("offer_type", T.StringType()),
    ("offer_category", T.StringType()),
    ("start_date", TS),
    ("end_date", TS),
    ("min_qty", T.IntegerType()),
    ("max_qty", T.IntegerType()),
)

SUBCATEGORY = _schema(
    ("subcategory_id", T.IntegerType()),
    ("category_id", T.IntegerType()),
    ("name", T.StringType()),
    ("modified_date", TS),
)

CATEGORY = _schema(
    ("category_id", T.IntegerType()),
    ("name", T.StringType()),
    ("modified_date", TS),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "order_header": ORDER_HEADER,
    "order_detail": ORDER_DETAIL,
    "product": PRODUCT,
    "price_history": PRICE_HISTORY,
    "cost_history": COST_HISTORY,
    "territory": TERRITORY,
    "offer": OFFER,
    "subcategory": SUBCATEGORY,
    "category": CATEGORY,
}

# Derived tables, in the column order the marts publish.

SALES_FACT = _schema(
    ("order_id", T.LongType()),
    ("order_date", T.DateType()),
    ("season", T.StringType()),
    ("line_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("product_id", T.LongType()),
    ("offer_id", T.IntegerType()),
    ("offer_description", T.StringType()),
    ("unit_price", MONEY),
    ("discount", T.DoubleType()),
    ("discount_flag", T.ByteType()),
    ("line_total", MONEY),
    ("order_subtotal", MONEY),
    ("order_tax", MONEY),
    ("order_freight", MONEY),
    ("order_total_due", MONEY),
    ("territory_id", T.IntegerType()),
    ("territory_name", T.StringType()),
)

PRODUCT_DIM = _schema(
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("standard_cost", MONEY),
    ("weight", T.DoubleType()),
    ("weight_unit", T.StringType()),
    ("category_name", T.StringType()),
    ("subcategory_name", T.StringType()),
    ("subcategory_id", T.IntegerType()),
    ("category_id", T.IntegerType()),
)

LINE_PROFIT = _schema(
    ("order_id", T.LongType()),
    ("order_date", T.DateType()),
    ("season", T.StringType()),
    ("weekday", T.StringType()),
    ("product_id", T.LongType()),
    ("discount", T.DoubleType()),
    ("offer_id", T.IntegerType()),
    ("offer_description", T.StringType()),
    ("quantity", T.IntegerType()),
    ("discount_flag", T.ByteType()),
    ("line_total", MONEY),
    ("total_cost", MONEY),
    ("territory_name", T.StringType()),
    ("product_name", T.StringType()),
    ("category_name", T.StringType()),
    ("subcategory_name", T.StringType()),
    ("line_freight", MONEY),
    ("line_tax", MONEY),
    ("total_sale", MONEY),
    ("total_profit", MONEY),
)

PRICE_RANGES = _schema(
    ("product_id", T.LongType()),
    ("list_price", MONEY),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
)
