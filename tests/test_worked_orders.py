"""Five made-up orders whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import jobs
from salesmart.operators.versions import latest_rows
from salesmart.sources.schemas import RAW_SCHEMAS
from salesmart.sources.tables import SchemaMismatchError

TABLES = {
    "territory": (("territory_id", "name"), [(1, "North")]),
    "offer": (("offer_id", "description"), [(1, "No discount"), (2, "Volume tier 1")]),
    "category": (("category_id", "name"), [(2, "Components")]),
    "subcategory": (("subcategory_id", "category_id", "name"), [(14, 2, "Frames")]),
    "product": (
        ("product_id", "name", "standard_cost", "weight", "weight_unit", "subcategory_id"),
        [
            (1, "Frame, Black", 40, 3.0, "LB", 14),
            (2, "Rim", 10, 908.0, "G", 14),
            (3, "Rear seat kit", 5, None, None, None),
            (4, "Washer", 0, 1.0, "LB", None),
            (5, "Crate", 8, 2.0, "KG", 99),
        ],
    ),
    "order_header": (
        ("order_id", "order_date", "territory_id", "subtotal", "tax", "freight", "total_due"),
        [
            (1, "2024-12-02", 1, 300, 24, 14, 338),
            (2, "2024-03-01", 1, 216, 16, 5, 237),
            (3, "2024-08-31", 1, 200, 16, 10, 226),
            (4, "2024-09-01", 9, 200, 16, 10, 226),
            (5, None, 1, 0, 0, 0, 0),
        ],
    ),
    "order_detail": (
        ("line_id", "order_id", "product_id", "quantity", "offer_id", "unit_price", "discount", "line_total"),
        [
            (1, 1, 1, 1, 2, 100, 0.0, 100),
            (2, 1, 2, 2, 1, 100, 0.0, 200),
            (3, 2, 3, 12, 2, 20, 0.1, 216),
            (4, 3, 1, 1, 1, 100, 0.0, 100),
            (5, 3, 4, 1, 1, 100, 0.0, 100),
            (6, 4, 1, 1, 1, 100, 0.0, 100),
            (7, 4, 5, 1, 1, 100, 0.0, 100),
        ],
    ),
    "price_history": (
        ("product_id", "start_date", "end_date", "list_price"),
        [
            (product, f"{year}-01-01", None if year == 2023 else f"{year}-12-31", price)
            for product, prices in {1: (10, 10, 12), 2: (10, 12, 10), 3: (10, 10, 10)}.items()
            for year, price in zip((2021, 2022, 2023), prices)
        ],
    ),
}


def _value(value, kind):
    if value is None:
        return None
    if isinstance(kind, T.DecimalType):
        return Decimal(value)
    return dt.datetime.fromisoformat(value) if isinstance(kind, T.TimestampNTZType) else value


@pytest.fixture
def store(spark, tmp_path):
    """Writes the tables, some of them with other rows, and returns their folder."""

    def write(**other_rows) -> str:
        for name, (columns, rows) in TABLES.items():
            given = [
                dict(zip(columns, row), modified_date="2025-01-01") for row in other_rows.get(name, rows)
            ]
            schema = RAW_SCHEMAS[name]
            full = [tuple(_value(row.get(f.name), f.dataType) for f in schema) for row in given]
            spark.createDataFrame(full, schema).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_sales_fact(spark, store):
    fact = jobs.sales_fact(spark, store())
    got = _rows(fact, "order_id", "line_id", "season", "territory_name", "offer_id", "offer_description", "discount_flag")
    assert got == [
        (1, 1, "Winter", "North", 1, "No discount", 0),
        (1, 2, "Winter", "North", 1, "No discount", 0),
        (2, 3, "Spring", "North", 2, "Volume tier 1", 1),
        (3, 4, "Summer", "North", 1, "No discount", 0),
        (3, 5, "Summer", "North", 1, "No discount", 0),
        (4, 6, "Autumn", None, 1, "No discount", 0),
        (4, 7, "Autumn", None, 1, "No discount", 0),
        (5, None, "Autumn", "North", None, None, 1),
    ]


def test_clean_product_dim(spark, store):
    dim = jobs.clean_product_dim(spark, store())
    assert _rows(dim, "product_id", "product_name", "weight", "weight_unit", "subcategory_name", "category_name") == [
        (1, "Frame-- Black", 3.0, "LB", "Frames", "Components"),
        (2, "Rim", 2.0, "LB", "Frames", "Components"),
        (3, "Rear seat kit", 0.0, "LB", "Saddles", "Components"),
        (5, "Crate", None, "LB", None, None),
    ]


def test_line_profit(spark, store):
    profit = jobs.load_costed_lines(jobs._tables(spark, store()))
    amounts = ("total_cost", "line_freight", "line_tax", "total_sale", "total_profit")
    got = _rows(profit, "order_id", "product_id", "weekday", *(F.col(c).cast("double") for c in amounts))
    assert got == [
        (1, 1, "Monday", 40, 6, 7.9992, 113.9992, 73.9992),
        (1, 2, "Monday", 20, 8, 15.9984, 223.9984, 203.9984),
        (2, 3, "Friday", 60, 0, 16, 232, 172),
        (3, 1, "Saturday", 40, 10, 8, 118, 78),
        (4, 1, "Sunday", 40, 10, 8, 118, 78),
        (4, 5, "Sunday", 8, None, 8, None, None),
    ]


def test_price_ranges(spark, store):
    day = lambda text: text and dt.date.fromisoformat(text)
    ranges = jobs.price_ranges(spark, store())
    assert _rows(ranges, "product_id", F.col("list_price").cast("int"), "start_date", "end_date") == [
        (1, 10, day("2021-01-01"), day("2022-12-31")),
        (1, 12, day("2023-01-01"), None),
        (2, 10, day("2021-01-01"), day("2021-12-31")),
        (2, 12, day("2022-01-01"), day("2022-12-31")),
        (3, 10, day("2021-01-01"), day("2022-12-31")),
    ]


@pytest.mark.parametrize(
    "other_rows, reason",
    [
        ({"territory": [(1, "North"), (1, "South")]}, "repeated territory_id 1"),
        ({"order_header": [(1, "2024-12-02", 1, 0, 24, 14, 38)]}, "zero divisor in column order_subtotal"),
        ({"order_detail": [(1, 1, 1, 0, 1, 100, 0.0, 0)]}, "(?i)divi.*by.zero"),
    ],
    ids=["repeated lookup key", "subtotal of zero", "weights without quantity"],
)
def test_rows_that_stop_the_job(spark, store, other_rows, reason):
    # Spark passes an error on as it is or, from a side that is being broadcast, inside another one.
    with pytest.raises((PySparkException, Py4JJavaError), match=reason):
        jobs.line_profit(spark, store(**other_rows)).collect()


def test_a_column_of_another_type_is_refused(spark, store, tmp_path):
    base = store()
    other = f"{tmp_path}/other"
    spark.read.parquet(f"{base}/offer.parquet").withColumn("offer_id", F.col("offer_id").cast("string")).write.parquet(
        f"{other}/offer.parquet"
    )
    with pytest.raises(SchemaMismatchError, match="offer_id"):
        jobs._tables(spark, other).offer


def test_price_change_at_the_ends_of_the_data(spark):
    """Orders from 1 January to 29 February: only the change on 1 February has both windows of 28 days."""
    from salesmart.plans.reports import price_change_impact

    days = [dt.datetime(2024, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    orders = spark.createDataFrame(list(enumerate(days)), "order_id long, order_date timestamp_ntz")
    lines = spark.createDataFrame([(i, 1, 2) for i in range(60)], "order_id long, product_id long, quantity int")
    starts = [dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 10), dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 20)]
    history = spark.createDataFrame(
        [(1, start, Decimal(price)) for price, start in enumerate(starts, 10)],
        "product_id long, start_date timestamp_ntz, list_price decimal(19,4)",
    )
    got = _rows(price_change_impact(lines, orders, history), "change_date", "units_before", "units_after", "unit_change")
    assert [r[1:] for r in got] == [(None, 56, None), (56, 56, 0.0), (56, None, None)]


def test_line_profit_stores_only_columns_it_reads(spark, store):
    profit = jobs.load_line_profit(jobs._tables(spark, store()))
    files = [f for f in profit.inputFiles() if "/product-lines-" in f]
    assert files and not {"line_id", "unit_price"} & set(spark.read.parquet(*files).columns)


def test_latest_rows_keep_the_nulls_of_the_latest_version(spark):
    feed = spark.createDataFrame(
        [("a", 1, 1, "x"), ("b", None, 2, None), ("a", None, 3, "y"), ("a", None, 3, "y"), (None, 5, 1, "z")],
        "name string, amount int, modified_date int, note string",
    )
    latest = latest_rows(feed, "name")
    assert latest.columns == feed.columns
    assert _rows(latest.na.fill("none", ["name"]), *feed.columns) == [("a", None, 3, "y"), ("b", None, 2, None), ("none", 5, 1, "z")]
