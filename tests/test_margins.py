"""Margins, profit bridges, affinities and offer terms: against SQL, their laws and rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import margins
from salesmart.sources.schemas import COST_HISTORY, ORDER_DETAIL, ORDER_HEADER, PRICE_HISTORY
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name, tol", [("product_margin_trend", 1e-9), ("profit_bridge", 0.011), ("product_affinity", 1e-9), ("offer_terms_audit", 0)])
def test_matches_sql(spark, data_root, folder, name, tol):
    base = f"{data_root}/{folder}"
    assert_matches(getattr(jobs, name)(spark, base), base, name, tol=tol)


def test_bridge_effects_add_up_to_the_change(spark, medium_dir):
    effects = sum(F.col(f"{c}_effect") for c in ("volume", "price", "discount", "cost", "range"))
    rest = jobs.profit_bridge(spark, medium_dir).select(F.abs(F.col("gross_profit") - F.col("previous_profit") - effects).alias("rest"))
    assert rest.count() > 5 and rest.agg(F.max("rest")).first()[0] <= Decimal("0.03")


def test_expected_units_have_the_sum_of_units(spark, odd_dir):
    grid = jobs.product_affinity(spark, odd_dir)
    sums = grid.groupBy("factor", "product_id").agg(F.sum("units").alias("u"), F.sum("expected_units").alias("e"), F.count("*").alias("n"))
    assert sums.where("abs(u - e) > 1e-6").count() == 0
    assert sums.select("factor", "n").distinct().count() == 2 and grid.where("line_count = 0").count() > 0


def test_repaired_lines_break_no_small_volume_offer(spark, small_dir):
    assert jobs.offer_terms_audit(spark, small_dir).where("offer_id = 2 AND quantity < 11").count() == 0


def _frame(spark, schema, *rows):
    """Made-up rows; dates are given as yyyy-mm-dd."""
    value = lambda v, name: dt.datetime.fromisoformat(v) if name.endswith("_date") and v else v
    return spark.createDataFrame([tuple(value(r.get(c), c) for c in schema.fieldNames()) for r in rows], schema)


def _sales(spark, *sales):
    """One order per (day, product, units, unit price, line total)."""
    orders = [{"order_id": i, "order_date": day, "modified_date": "2020-01-01"} for i, (day, *_) in enumerate(sales)]
    lines = [
        {"order_id": i, "line_id": i, "product_id": p, "quantity": q, "unit_price": Decimal(price), "line_total": Decimal(total), "modified_date": "2020-01-01"}
        for i, (_, p, q, price, total) in enumerate(sales)
    ]
    return _frame(spark, ORDER_HEADER, *orders), _frame(spark, ORDER_DETAIL, *lines)


def _periods(spark, schema, value, *rows):
    return _frame(spark, schema, *({"product_id": p, "start_date": a, "end_date": b, value: Decimal(v)} for p, a, b, v in rows))


def test_margin_around_a_price_change(spark):
    orders, lines = _sales(
        spark, ("2021-01-10", 1, 10, 10, 100), ("2021-02-10", 1, 10, 10, 100), ("2021-03-15", 1, 5, 20, 100), ("2021-03-31", 1, 1, 20, 20),
        ("2021-06-01", 1, 2, 20, 30), ("2021-01-10", 2, 1, 5, 5), (None, 1, 100, 10, 1000),
    )
    # Two periods of one price make one run; the list price has a gap in June, and product 2 has no cost.
    prices = _periods(spark, PRICE_HISTORY, "list_price", (1, "2021-01-01", "2021-01-31", 10), (1, "2021-02-01", "2021-02-28", 10), (1, "2021-03-01", "2021-05-31", 20), (2, "2021-01-01", None, 5))
    costs = _periods(spark, COST_HISTORY, "standard_cost", (1, "2021-01-01", "2021-01-31", 4), (1, "2021-02-01", None, 8), (2, "2021-01-01", None, 0))
    rows = margins.product_margin_trend(orders, lines, prices, costs).orderBy("month").collect()
    found = [(r.month.month, r.period_start and r.period_start.month, r.price_change, r.units, int(r.revenue), int(r.cost), round(r.margin, 4), r.previous_margin and round(r.previous_margin, 4)) for r in rows]
    assert found == [
        (1, 1, None, 10, 100, 40, 0.6, None),
        (2, 1, None, 10, 100, 80, 0.2, None),
        (3, 3, 1.0, 6, 120, 48, 0.6, 0.4),
        (6, None, None, 2, 30, 16, 0.4667, None),
    ]


def test_bridge_between_two_years(spark):
    orders, lines = _sales(
        spark, ("2021-05-01", 1, 10, 10, 90), ("2022-05-01", 1, 12, 11, 120), ("2021-05-01", 2, 1, 50, 50), ("2022-05-01", 3, 2, 30, 60), ("2023-05-01", 4, 1, 9, 9)
    )
    costs = _periods(spark, COST_HISTORY, "standard_cost", (1, "2021-01-01", "2021-12-31", 5), (1, "2022-01-01", None, 6), *((p, "2021-01-01", None, 5) for p in (2, 3, 4)))
    categories = spark.createDataFrame([(1, "Bikes"), (2, "Bikes"), (3, "Bikes"), (4, None)], "product_id long, category_name string")
    [row] = margins.profit_bridge(orders, lines, categories, costs).collect()
    # Product 1: 10 units at 10, less 1 discount and 5 cost; then 12 at 11, less 1 and 6. Product 2 goes (45), product 3 comes (50).
    assert (row.category_name, row.year, row.previous_profit, row.gross_profit) == ("Bikes", 2022, 85, 98)
    assert [float(row[f"{c}_effect"]) for c in ("volume", "price", "discount", "cost", "range")] == [8, 12, 0, -12, 5]
