"""Loads that write: refreshes, extracts, partitioned storage, merges."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import refresh
from salesmart.sources.sinks import current_location
from salesmart.sources.tables import SourceTables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="salesmart-tables-")


def test_refresh_table_publishes_and_rejects_unknown(spark, small_dir, root):
    t = SourceTables(spark, small_dir)
    first = refresh.refresh_table(spark, t, "sales_fact", root)
    loc1 = current_location(spark, "sales_fact")
    again = refresh.refresh_table(spark, t, "sales_fact", root)
    assert current_location(spark, "sales_fact") != loc1
    assert _rows(first) == _rows(again) == _rows(jobs.sales_fact(spark, small_dir))
    with pytest.raises(refresh.UnknownTableError):
        refresh.refresh_table(spark, t, "no_such_table", root)


def test_nightly_refresh_counts_and_is_repeatable(spark, odd_dir, root):
    t = SourceTables(spark, odd_dir)
    counts = dict(refresh.nightly_refresh(spark, t, root).collect())
    assert counts["sales_fact"] == jobs.sales_fact(spark, odd_dir).count()
    assert counts["product_dim"] == jobs.clean_product_dim(spark, odd_dir).count()
    assert counts["line_profit"] == jobs.line_profit(spark, odd_dir).count()
    assert counts["price_ranges"] == jobs.price_ranges(spark, odd_dir).count()
    dim1 = _rows(spark.table("product_dim"))
    counts2 = dict(refresh.nightly_refresh(spark, t, root).collect())
    assert counts == counts2
    # The stored dimension is cleaned once, not once per run.
    assert _rows(spark.table("product_dim")) == dim1 == _rows(jobs.clean_product_dim(spark, odd_dir))


def test_csv_extract_round_trip(spark, odd_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "extract")
    back = jobs.export_line_profit_csv(spark, odd_dir, path)
    written = _rows(back)
    assert written == _rows(jobs.line_profit(spark, odd_dir))
    with open(next(os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv")), encoding="utf-8") as fh:
        assert fh.readline().strip().split(",")[:3] == ["order_id", "order_date", "season"]
    # A rerun replaces the folder instead of adding to it.
    assert _rows(jobs.export_line_profit_csv(spark, odd_dir, path)) == written


def test_partitioned_rewrite_keeps_other_months(spark, small_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="months-"), "lp")
    full = jobs.partitioned_line_profit(spark, small_dir, path)
    expected = _rows(refresh.with_order_month(jobs.line_profit(spark, small_dir)))
    assert _rows(full) == expected
    month = full.where(F.col("order_month").isNotNull()).agg(F.min("order_month")).first()[0]
    before = {p for p in os.listdir(path) if p.startswith("order_month=")}
    stamps = {p: os.path.getmtime(os.path.join(path, p)) for p in before}
    again = jobs.partitioned_line_profit(spark, small_dir, path, months=[month, None])
    assert _rows(again) == expected
    untouched = [p for p in before if p not in (f"order_month={month}", "order_month=__HIVE_DEFAULT_PARTITION__")]
    assert all(os.path.getmtime(os.path.join(path, p)) == stamps[p] for p in untouched)


@pytest.mark.parametrize("since", [dt.datetime(2022, 1, 1), dt.datetime(2024, 7, 1), dt.datetime(2030, 1, 1)])
def test_upsert_equals_full_load(spark, odd_dir, root, since):
    t = SourceTables(spark, odd_dir)
    merged = refresh.upsert_sales_fact(spark, t, since, root)
    assert _rows(merged) == _rows(jobs.sales_fact(spark, odd_dir))
    # Merging again finds nothing after the mark.
    assert _rows(refresh.merge_sales_fact(spark, t, root)) == _rows(merged)


def test_merge_writes_only_blocks_with_changed_orders(spark, small_dir, root):
    t, size = SourceTables(spark, small_dir), 50
    changes = lambda since: F.col("modified_date") > F.lit(since.isoformat()).cast("timestamp_ntz")
    since = t.order_detail.agg(F.max("modified_date")).first()[0] - dt.timedelta(days=3)
    refresh.initial_sales_fact(spark, t, since, root, size)
    folder = current_location(spark, "sales_fact").removeprefix("file:")
    times = lambda: {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}
    before = times()
    merged = refresh.merge_sales_fact(spark, t, root, size)
    assert _rows(merged) == _rows(refresh.build_sales_fact(t))
    kept = {f for f, at in times().items() if before.get(f) == at}
    line_ids = t.order_detail.where(changes(since)).select("line_id").distinct()
    orders = t.order_detail.join(line_ids, "line_id", "left_semi").select("order_id").union(t.order_header.where(changes(since)).select("order_id"))
    touched = orders.selectExpr(f"order_id div {size}").distinct().count()
    blocks = spark.table("sales_fact").select("order_block").distinct().count()
    assert 0 < touched < blocks / 2 and len(kept) >= blocks - touched
    # A full load replaces the blocks by a table without them.
    assert _rows(jobs.sales_fact(spark, small_dir)) == _rows(spark.table("sales_fact")) == _rows(merged)


@pytest.mark.parametrize("since", [dt.datetime(2020, 1, 1), dt.datetime(2024, 7, 1)])
def test_incremental_price_ranges_equal_full(spark, odd_dir, root, since):
    t = SourceTables(spark, odd_dir)
    merged = refresh.incremental_price_ranges(spark, t, since, root)
    assert _rows(merged) == _rows(jobs.price_ranges(spark, odd_dir))


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/New_York"])
def test_upsert_does_not_depend_on_the_local_time_zone(spark, odd_dir, root, zone, monkeypatch):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        t = SourceTables(spark, odd_dir)
        merged = _rows(refresh.upsert_sales_fact(spark, t, dt.datetime(2024, 7, 1), root))
        assert _rows(refresh.merge_sales_fact(spark, t, root)) == merged
    finally:
        monkeypatch.undo()
        time.tzset()
    assert merged == _rows(jobs.sales_fact(spark, odd_dir))


def test_a_month_without_orders_is_emptied(spark, odd_dir):
    profit = jobs.line_profit(spark, odd_dir)
    months = [r[0] for r in refresh.with_order_month(profit).select("order_month").where("order_month is not null").distinct().collect()]
    gone = F.trunc("order_date", "month") == F.lit(min(months))
    rest = profit.where(~F.coalesce(gone, F.lit(False)))
    for rewritten in (None, [min(months)]):
        path = os.path.join(tempfile.mkdtemp(prefix="months-"), "lp")
        refresh.write_partitioned_line_profit(spark, profit, path)
        stored = refresh.write_partitioned_line_profit(spark, rest, path, rewritten)
        assert _rows(stored) == _rows(refresh.with_order_month(rest))
