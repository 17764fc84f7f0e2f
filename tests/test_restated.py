"""Lasting views, the history of the fact and restated revenue."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import refresh
from salesmart.sources.schemas import ORDER_DETAIL, ORDER_HEADER, SALES_FACT
from salesmart.sources.tables import SourceTables
from tests.oracle import assert_matches


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_views_last_and_show_reloads(spark, small_dir, odd_dir):
    described = jobs.publish_reporting_views(spark, odd_dir).collect()
    reader = spark.newSession()
    expected = {"line_profit": jobs.line_profit(spark, odd_dir), "price_ranges": jobs.price_ranges(spark, odd_dir)}
    for name, df in expected.items():
        view = reader.table(name)
        assert [(f.name, f.dataType) for f in view.schema] == [(f.name, f.dataType) for f in df.schema]
        assert _rows(view) == _rows(df)
        told = [(r.position, r.column_name, r.column_type, r.row_count, r.null_count) for r in described if r.view_name == name]
        nulls = df.agg(*(F.count_if(F.isnull(c)) for c in df.columns)).first()
        assert sorted(told) == [(i + 1, c, t, df.count(), nulls[i]) for i, (c, t) in enumerate(df.dtypes)]
    # The same session sees a reload of the tables, without publishing again.
    refresh.load_reporting_tables(spark, SourceTables(spark, small_dir))
    assert _rows(reader.table("line_profit")) == _rows(jobs.line_profit(spark, small_dir))


def test_offer_matrix_reloads_the_fact(spark, odd_dir):
    if spark.catalog.tableExists("sales_fact"):
        spark.sql("DROP TABLE sales_fact")
    matrix = jobs.offer_matrix(spark, odd_dir)
    assert matrix.where("offer_id = 2 AND quantity < 11").count() == 0
    expected = refresh.build_sales_fact(SourceTables(spark, odd_dir))
    assert _rows(spark.table("sales_fact")) == _rows(expected)


MOMENTS = [dt.datetime(2020, 1, 1), dt.datetime(2021, 3, 7, 12), dt.datetime(2022, 7, 1), dt.datetime(2023, 12, 31), dt.datetime(2024, 10, 5), dt.datetime(2030, 1, 1)]


def _as_of(history, moment):
    at = F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*SALES_FACT.fieldNames())


def test_history_gives_the_fact_of_any_moment(spark, odd_dir):
    t = SourceTables(spark, odd_dir)
    history = jobs.sales_fact_history(spark, odd_dir)
    recorded = [r[0] for r in t.order_detail.select("modified_date").distinct().orderBy("modified_date").limit(40).collect()]
    for moment in [*MOMENTS, recorded[20]]:
        assert _rows(_as_of(history, moment)) == _rows(refresh.build_sales_fact(t, until=moment)), moment
    assert _rows(spark.table("sales_fact_history")) == _rows(history)


def _feeds(spark, headers, details):
    """Made-up orders (id, territory, day recorded) and lines (order, line, quantity, day recorded)."""
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    header = [{"order_id": o, "territory_id": t, "order_date": day(0), "subtotal": 1, "modified_date": day(n)} for o, t, n in headers]
    detail = [{"order_id": o, "line_id": i, "quantity": q, "offer_id": 1, "discount": 0.0, "modified_date": day(n)} for o, i, q, n in details]
    frame = lambda rows, schema: spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)
    money = lambda rows: [{**r, "subtotal": None} for r in rows]
    return frame(money(header), ORDER_HEADER), frame(detail, ORDER_DETAIL), day


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_restated_revenue(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    report = jobs.revenue_restatement(spark, base)
    assert_matches(report, base, "revenue_restatement", tol=1e-9)
    assert report.where("current_revenue <> closed_revenue + late_revenue + correction").count() == 0
    assert report.where("late_lines > 0").count() > 0
