"""The mart jobs against their reference SQL, at two scales and on the
small table copy with NULLs, repeats and repeated keys."""

from __future__ import annotations

import pytest

from salesmart import jobs
from tests.oracle import assert_matches

EXACT = [
    "current_order_lines",
    "current_orders",
    "repair_offers",
    "sales_fact",
    "product_dim",
    "clean_product_dim",
    "normalize_weight",
    "impute_category",
    "allocate_tax",
    "price_ranges",
    "price_rank",
    "price_periods",
]
# Freight shares are rounded doubles: at exact rounding ties either neighbour
# is right, so these compare within one unit of the fourth decimal.
TOLERANT = ["line_profit", "allocate_freight", "order_weight_totals"]


@pytest.mark.parametrize("name", ["sales_fact", "line_profit", "offer_matrix"])
def test_medium_scale(spark, medium_dir, name):
    df = getattr(jobs, name)(spark, medium_dir)
    assert_matches(df, medium_dir, name, tol=0.0001, ordered=False)


def test_offer_matrix_order(spark, odd_dir):
    df = jobs.offer_matrix(spark, odd_dir)
    rows = [(r.offer_id, r.quantity) for r in df.collect()]
    as_key = [(o is not None, o or 0, q is not None, q or 0) for o, q in rows]
    assert as_key == sorted(as_key)
    assert not [r for r in rows if r[0] == 2 and r[1] is not None and r[1] < 11]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_freight_shares_equal_a_window_over_the_order(spark, request, folder):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from salesmart.functions.columns import round_money
    from salesmart.operators.allocation import with_freight_share
    from salesmart.sources.tables import SourceTables

    t = SourceTables(spark, request.getfixturevalue(folder))
    fact = jobs.load_sales_fact(t)
    lines = fact.where("product_id IS NOT NULL").join(
        jobs.load_product_dim(t).select("product_id", "weight"), "product_id", "inner"
    )
    order, load = Window.partitionBy("order_id"), F.col("weight") * F.col("quantity")
    share = F.when(F.sum("weight").over(order) == 0, F.lit(0).cast("decimal(19,4)")).otherwise(
        round_money(load / F.sum(load).over(order) * F.col("order_freight"))
    )

    def rows(df):
        return sorted(tuple(r) for r in df.select("order_id", "line_id", "line_freight").collect())

    assert rows(with_freight_share(lines)) == rows(lines.withColumn("line_freight", share))


def test_exact_tax_shares_balance(spark, odd_dir):
    from collections import defaultdict
    from decimal import ROUND_HALF_UP, Decimal
    from fractions import Fraction

    t = jobs._tables(spark, odd_dir)
    orders = {r.order_id: r for r in jobs.load_current_orders(t).collect()}
    lines = {r.line_id: r for r in jobs.load_current_lines(t).collect()}
    given = defaultdict(Decimal)
    for r in jobs.exact_tax_shares(spark, odd_dir).collect():
        given[r.order_id] += r.line_tax
        if r.line_id is None:
            assert r.line_tax != 0
            continue
        order, total = orders[r.order_id], lines[r.line_id].line_total.quantize(Decimal("0.0001"), ROUND_HALF_UP)
        share = Fraction(order.tax) * Fraction(total) / Fraction(order.subtotal) if order.subtotal else Fraction(0)
        assert abs(Fraction(r.line_tax) - share) <= Fraction(1, 20000)
    assert all(given[k] == o.tax for k, o in orders.items())


def test_drilldown_reads_one_order(spark, small_dir):
    profit = jobs.line_profit(spark, small_dir).cache()
    order_id = profit.groupBy("order_id").count().orderBy("count", ascending=False).first()[0]
    got = jobs.order_drilldown(spark, small_dir, order_id)
    assert sorted(map(str, got.collect())) == sorted(map(str, profit.where(profit.order_id == order_id).collect()))
    profit.unpersist()
    assert f"EqualTo(order_id,{order_id})" in got._jdf.queryExecution().executedPlan().toString()


def test_jobs_without_freight_read_the_lines_once(spark, small_dir):
    for job in (jobs.top_products, jobs.allocate_tax, jobs.season_category_sales):
        plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("carrier_tracking_number") == 1, job.__name__


def test_lines_are_moved_without_looked_up_names(spark, small_dir):
    written = [f for f in jobs.line_profit(spark, small_dir).inputFiles() if "-lines-" in f]
    assert written and not {"offer_description", "territory_name"} & set(spark.read.parquet(*written).columns)


def test_loads_store_their_tables(spark, odd_dir):
    for job, table in ((jobs.repair_offers, "repaired_order_lines"), (jobs.clean_product_dim, "product_dim")):
        result = job(spark, odd_dir)
        assert sorted(map(str, spark.table(table).collect())) == sorted(map(str, result.collect()))
