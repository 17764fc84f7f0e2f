"""Streaming loads: results equal the batch jobs, across stops and restarts.

Each test lands the raw feed rows it streams into a fresh folder in two
parts, runs the stream to the end of the first part, lands the second part,
and resumes the same query from its checkpoint.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.operators.versions import latest_per_key
from salesmart.sources.tables import SourceTables
from salesmart.streaming.daily_revenue import catch_up_daily_revenue
from salesmart.streaming.late_alerts import catch_up_late_alerts


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def _land(df, folder, mode="errorifexists", files=3):
    df.repartitionByRange(files, "modified_date").sortWithinPartitions("modified_date").write.mode(mode).parquet(folder)


@pytest.fixture
def run_dir():
    return tempfile.mkdtemp(prefix="salesmart-stream-")


def _split(df):
    """(older, newer) halves of a feed at its median modified_date."""
    stamp = F.unix_micros(F.col("modified_date").cast("timestamp"))
    cut = df.select(stamp.alias("s")).approxQuantile("s", [0.5], 0.0)[0]
    return df.where(stamp <= cut), df.where(stamp > cut)


def test_streamed_daily_revenue_counts_current_lines_once(spark, odd_dir, run_dir):
    t = SourceTables(spark, odd_dir)
    feed = f"{run_dir}/feed/detail"
    old_d, new_d = _split(t.order_detail)
    _land(old_d, feed)
    root = f"{run_dir}/store"
    catch_up_daily_revenue(spark, feed, t.order_header, t.territory, root, max_files_per_trigger=2)
    _land(new_d.unionByName(old_d), feed, "append")
    final = catch_up_daily_revenue(spark, feed, t.order_header, t.territory, root, max_files_per_trigger=2)

    lines = latest_per_key(t.order_detail, "line_id")
    orders = latest_per_key(t.order_header, "order_id").where(F.col("order_date").isNotNull())
    territory = t.territory.select("territory_id", F.col("name").alias("territory_name"))
    brute = (
        lines.join(orders.select("order_id", "order_date", "territory_id"), "order_id")
        .join(territory, "territory_id", "left")
        .groupBy(F.col("order_date").cast("date").alias("order_date"), "territory_name")
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("line_total").cast("decimal(35,6)").alias("revenue"))
    )
    assert final.schema.simpleString() == brute.schema.simpleString()
    assert _rows(final) == _rows(brute)


def test_late_alerts_are_never_repeated(spark, odd_dir, run_dir):
    t = SourceTables(spark, odd_dir)
    feed = f"{run_dir}/feed/detail"
    out, checkpoint = f"{run_dir}/alerts", f"{run_dir}/_checkpoint"
    old_d, new_d = _split(t.order_detail)
    _land(old_d, feed)
    catch_up_late_alerts(spark, feed, t.order_header, out, checkpoint, max_files_per_trigger=1)
    _land(new_d.unionByName(old_d), feed, "append")
    alerts = catch_up_late_alerts(spark, feed, t.order_header, out, checkpoint, max_files_per_trigger=1)
    expected = _rows(jobs.late_arriving_lines(spark, odd_dir))
    assert len(expected) > 0
    assert _rows(alerts) == expected
    assert alerts.count() == alerts.select("line_id", "modified_date").distinct().count()


def _header(order_id, day, territory_id, stamp):
    from datetime import datetime
    from decimal import Decimal

    money = Decimal("10.0000")
    return (order_id, datetime(2024, 1, day), datetime(2024, 1, day + 1), 5, True, 7, territory_id,
            money, money, money, money, None, datetime(2024, 1, day, stamp))


def _line(order_id, line_id, qty, offer_id, stamp, day=1):
    from datetime import datetime
    from decimal import Decimal

    return (order_id, line_id, None, qty, 900, offer_id, Decimal("2.0000"), 0.0,
            Decimal(qty * 2).quantize(Decimal("0.000001")), datetime(2024, 1, day, stamp))


def _stopping_after(writes, monkeypatch, module):
    """Make ``module`` stop before its write number ``writes``."""
    write, done = module.write_batch, []

    def stopping(*args):
        if len(done) == writes:
            raise KeyboardInterrupt
        done.append(1)
        return write(*args)

    monkeypatch.setattr(module, "write_batch", stopping)


@pytest.mark.parametrize("writes", range(2))
def test_revenue_merge_survives_a_stop_between_any_two_writes(spark, odd_dir, run_dir, monkeypatch, writes):
    from salesmart.streaming import daily_revenue

    t = SourceTables(spark, odd_dir)
    old_d, new_d = _split(t.order_detail)
    read = lambda root: _rows(daily_revenue.read_daily_revenue(spark, root, t.order_header, t.territory))
    daily_revenue.merge_batch(t.order_detail, 0, f"{run_dir}/at-once")
    daily_revenue.merge_batch(old_d, 0, f"{run_dir}/store")
    before = read(f"{run_dir}/store")
    with monkeypatch.context() as m:
        _stopping_after(writes, m, daily_revenue)
        with pytest.raises(KeyboardInterrupt):
            daily_revenue.merge_batch(new_d, 1, f"{run_dir}/store")
    assert read(f"{run_dir}/store") == before
    for _ in range(2):
        daily_revenue.merge_batch(new_d, 1, f"{run_dir}/store")
    assert read(f"{run_dir}/store") == read(f"{run_dir}/at-once")


def test_headers_that_arrive_after_their_lines(spark, odd_dir, run_dir):
    """All lines first, half of the headers known; the rest after a restart."""
    t = SourceTables(spark, odd_dir)
    feed = f"{run_dir}/feed/detail"
    _land(t.order_detail, feed, files=1)
    some = t.order_header.where(F.col("order_id") % 2 == 0)
    for headers in (some, t.order_header):
        revenue = catch_up_daily_revenue(spark, feed, headers, t.territory, f"{run_dir}/revenue")
        alerts = catch_up_late_alerts(spark, feed, headers, f"{run_dir}/alerts", f"{run_dir}/_checkpoint")
    at_once = catch_up_daily_revenue(spark, feed, t.order_header, t.territory, f"{run_dir}/at-once")
    assert _rows(revenue) == _rows(at_once)
    assert _rows(alerts) == _rows(jobs.late_arriving_lines(spark, odd_dir))
