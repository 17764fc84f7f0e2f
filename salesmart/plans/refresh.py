"""Loads that write: full refreshes, extracts, partitioned storage and
incremental merges.

Tables live below a root folder (by default under ``spark.checkpoint.dir``)
and are published in the session catalog as versions (see
``salesmart.sources.sinks``). Derived tables are always rebuilt from the raw
sources in one plan, so the dimension is cleaned exactly once per load however
often a load is repeated.

Incremental merges keep a high-water mark of ``modified_date`` per table.
Changes after the mark decide which orders (or products) are affected; those
are recomputed from the whole recorded history and replace their old rows,
and every other row is kept as stored. A merge that is repeated finds no
changes after the advanced mark and does nothing; a merge that stopped before
recording its mark recomputes the same keys and publishes the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators.history import price_ranges
from salesmart.plans import marts, quality
from salesmart.plans.views import view_statements
from salesmart.session import checkpoint_root
from salesmart.sources.schemas import LINE_PROFIT, PRICE_RANGES, PRODUCT_DIM, SALES_FACT
from salesmart.sources.sinks import (
    conform,
    current_location,
    overwrite_partitions,
    publish_table,
    read_csv_extract,
    switch_table,
    version_path,
    write_csv_extract,
)
from salesmart.sources.scratch import written
from salesmart.sources.tables import SourceTables, table_path

DERIVED_TABLES = ("sales_fact", "product_dim")
PUBLISHED = ("sales_fact", "product_dim", "line_profit", "price_ranges")
DEFAULT_SINCE = dt.datetime(2024, 7, 1)
# Orders whose fact rows are stored, and rewritten, together.
ORDERS_PER_BLOCK = 1_000_000

PARTITIONED_LINE_PROFIT = T.StructType(
    [T.StructField("order_month", T.DateType(), True), *LINE_PROFIT.fields]
)

_HIGH_WATER = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("high_water", T.TimestampNTZType())]
)


class UnknownTableError(ValueError):
    """A refresh was asked for a table it does not build."""


def table_root(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/salesmart/tables"


# ----------------------------------------------------------------- builders


def _moment(at: dt.datetime) -> Column:
    """``at`` as it is written, whatever the time zones of the driver and the session."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def build_sales_fact(t: SourceTables, until: dt.datetime | None = None) -> DataFrame:
    """The fact from repaired current lines and current orders, optionally as
    recorded up to ``until``."""
    header, detail = t.order_header, t.order_detail
    if until is not None:
        header = header.where(F.col("modified_date") <= _moment(until))
        detail = detail.where(F.col("modified_date") <= _moment(until))
    lines = marts.repair_offers(marts.current_order_lines(detail))
    fact = marts.sales_fact(marts.current_orders(header), lines, t.territory, t.offer)
    return conform(fact, SALES_FACT)


def build_product_dim(t: SourceTables, clean: bool = True) -> DataFrame:
    dim = marts.product_dim(t.product, t.subcategory, t.category)
    return conform(marts.clean_product_dim(dim) if clean else dim, PRODUCT_DIM)


def store_sales_fact(spark: SparkSession, t: SourceTables, root: str | None = None) -> DataFrame:
    """Load table ``sales_fact`` and return the version just written.

    The rows with lines are written first. Which orders have none is then read
    from the stored order ids, so the line feed is scanned only once. Readers
    see the new version when both parts are there."""
    path = version_path(root or table_root(spark), "sales_fact")
    orders, lines = marts.current_orders(t.order_header), marts.repair_offers(marts.current_order_lines(t.order_detail))
    conform(marts.fact_lines(orders, lines, t.territory, t.offer), SALES_FACT).write.parquet(path)
    with_lines = spark.read.schema(SALES_FACT).parquet(path)
    conform(marts.lineless_orders(orders, with_lines, t.territory), SALES_FACT).write.mode("append").parquet(path)
    switch_table(spark, "sales_fact", path)
    return spark.read.schema(SALES_FACT).parquet(path)


def refresh_table(spark: SparkSession, t: SourceTables, name: str, root: str | None = None) -> DataFrame:
    """Rebuild derived table ``name`` from its sources and publish it in full.
    The dimension is published as loaded; ``nightly_refresh`` cleans it in the
    same plan."""
    if name == "sales_fact":
        store_sales_fact(spark, t, root)
    elif name == "product_dim":
        publish_table(spark, build_product_dim(t, clean=False), name, root or table_root(spark))
    else:
        raise UnknownTableError(f"no refresh for table {name!r}; known: {', '.join(DERIVED_TABLES)}")
    return spark.table(name)


def nightly_refresh(spark: SparkSession, t: SourceTables, root: str | None = None) -> DataFrame:
    """Full load: repair lines, rebuild the fact and the cleaned dimension,
    publish the line_profit and price_ranges views, and report row counts.

    Each step replaces its output as a whole, so a run that stopped part-way
    and is started again ends with the same tables as one clean run."""
    load_reporting_tables(spark, t, root)
    publish_views(spark, t)
    counts = [(name, spark.newSession().table(name).count()) for name in PUBLISHED]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def load_reporting_tables(spark: SparkSession, t: SourceTables, root: str | None = None) -> None:
    """Load ``sales_fact`` and the cleaned ``product_dim``, the tables that the reporting views read."""
    store_sales_fact(spark, t, root)
    publish_table(spark, build_product_dim(t, clean=True), "product_dim", root or table_root(spark))


def publish_views(spark: SparkSession, t: SourceTables) -> None:
    """Publish ``line_profit`` and ``price_ranges`` as lasting views, replacing earlier ones.

    ``line_profit`` reads the current versions of the loaded tables and
    ``price_ranges`` the price history where it lies, so reloads show through."""
    for name, text in view_statements(table_path(t.base, "price_history")).items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {text}")


def describe_views(spark: SparkSession, names: tuple[str, ...] = ("line_profit", "price_ranges")) -> DataFrame:
    """One row per view and column as another session reads them: its type, the view's rows and the column's NULLs."""
    rows = []
    for name in names:
        view = spark.newSession().table(name)
        counts = view.agg(F.count("*"), *(F.count_if(F.isnull(c)) for c in view.columns)).first()
        rows += [(name, i + 1, f.name, f.dataType.simpleString(), counts[0], counts[i + 1]) for i, f in enumerate(view.schema)]
    return spark.createDataFrame(
        rows, "view_name string, position int, column_name string, column_type string, row_count bigint, null_count bigint"
    )


def stored(spark: SparkSession, df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Publish ``df`` as table ``name`` and return the version just written,
    which later loads leave as it is."""
    return spark.read.schema(df.schema).parquet(publish_table(spark, df, name, root or table_root(spark)))


def split_order_lines(spark: SparkSession, t: SourceTables) -> tuple[DataFrame, DataFrame]:
    """Check the current lines once and store them as two tables: rejected ones
    with their reasons in ``quarantined_lines``, the rest in ``trusted_order_lines``."""
    lines = marts.current_order_lines(t.order_detail)
    flagged = written(quality.flag_untrusted_lines(lines, t.order_header, t.product, t.offer), "checked-lines")
    rejected = stored(spark, quality.rejected_lines(flagged), "quarantined_lines")
    return rejected, stored(spark, quality.accepted_lines(flagged).select(*lines.columns), "trusted_order_lines")


class UnbalancedLoadError(RuntimeError):
    """Fact and quarantine don't hold every current line exactly once."""


def trusted_sales_load(spark: SparkSession, t: SourceTables) -> DataFrame:
    """Load the fact from trusted lines only, as table ``trusted_sales_fact``.

    Orders without trusted lines keep a row without line columns. A line that
    refers to a missing order is rejected, so every current line must be in the
    fact or in quarantine; the load fails before it publishes the fact if not."""
    rejected, trusted = split_order_lines(spark, t)
    fact = marts.sales_fact(marts.current_orders(t.order_header), marts.repair_offers(trusted), t.territory, t.offer)
    path = version_path(table_root(spark), "trusted_sales_fact")
    conform(fact, SALES_FACT).write.parquet(path)
    fact = spark.read.schema(SALES_FACT).parquet(path)
    placed = fact.where(F.col("line_id").isNotNull()).select("line_id").unionByName(rejected.select("line_id"))
    counts = placed.select("line_id", F.lit(1).alias("placed"), F.lit(0).alias("current")).unionByName(
        t.order_detail.select("line_id").distinct().select("line_id", F.lit(0).alias("placed"), F.lit(1).alias("current"))
    )
    wrong = counts.groupBy("line_id").agg(F.sum("placed").alias("p"), F.sum("current").alias("c")).where("p <> 1 OR c <> 1").count()
    if wrong:
        raise UnbalancedLoadError(f"{wrong} lines are not in exactly one of fact and quarantine")
    switch_table(spark, "trusted_sales_fact", path)
    return fact


# ---------------------------------------------------------------- extracts


def export_line_profit_csv(spark: SparkSession, profit: DataFrame, path: str) -> DataFrame:
    """Write the line_profit rows as a CSV extract (replacing ``path``) and
    return them as read back from it."""
    write_csv_extract(conform(profit, LINE_PROFIT), path)
    return read_csv_extract(spark, path, LINE_PROFIT)


def with_order_month(profit: DataFrame) -> DataFrame:
    return profit.select(F.trunc("order_date", "month").alias("order_month"), *LINE_PROFIT.fieldNames())


def write_partitioned_line_profit(
    spark: SparkSession,
    profit: DataFrame,
    path: str,
    months: list[dt.date | None] | None = None,
) -> DataFrame:
    """Store line_profit partitioned by order month. With ``months`` only those
    partitions are rewritten (None stands for the undated orders); without, the
    whole folder is replaced. A month that has lost its orders is emptied.
    Returns the stored rows."""
    monthly = with_order_month(profit)
    if months is None:
        # A dynamic overwrite would keep the partitions of months without rows.
        monthly.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("order_month").parquet(path)
    else:
        dated = [m for m in months if m is not None]
        pick = F.col("order_month").isin(*dated) if dated else F.lit(False)
        if None in months:
            pick = pick | F.col("order_month").isNull()
        overwrite_partitions(monthly.where(pick), path, ["order_month"])
        present = {r[0] for r in monthly.where(pick).select("order_month").distinct().collect()}
        for month in set(months) - present:
            folder = f"order_month={month or '__HIVE_DEFAULT_PARTITION__'}"
            monthly.drop("order_month").limit(0).write.mode("overwrite").parquet(f"{path}/{folder}")
    return read_partitioned_line_profit(spark, path)


def read_partitioned_line_profit(spark: SparkSession, path: str) -> DataFrame:
    stored = spark.read.schema(PARTITIONED_LINE_PROFIT).parquet(path)
    return stored.select(*PARTITIONED_LINE_PROFIT.fieldNames())


# -------------------------------------------------------- incremental merges


def _high_water_table(name: str) -> str:
    return f"{name}_high_water"


def read_high_water(spark: SparkSession, name: str) -> dt.datetime | None:
    table = _high_water_table(name)
    if not spark.catalog.tableExists(table):
        return None
    row = spark.table(table).where(F.col("table_name") == name).agg(F.max("high_water")).first()
    return row[0]


def record_high_water(spark: SparkSession, name: str, mark: dt.datetime, root: str) -> None:
    df = spark.createDataFrame([(name, mark)], _HIGH_WATER)
    publish_table(spark, df, _high_water_table(name), root)


def _max_modified(*frames: DataFrame) -> dt.datetime | None:
    marks = [f.agg(F.max("modified_date")).first()[0] for f in frames]
    marks = [m for m in marks if m is not None]
    return max(marks) if marks else None


def in_order_blocks(fact: DataFrame, orders_per_block: int) -> DataFrame:
    """Fact rows with ``order_block``, the range of order ids that they are stored by.

    Orders never change their block, and changes mostly concern recent orders,
    so a merge rewrites few blocks however long the history is."""
    return fact.select(*SALES_FACT.fieldNames(), _order_block(orders_per_block).alias("order_block"))


def _order_block(orders_per_block: int) -> Column:
    return F.expr(f"order_id div {orders_per_block}")


def initial_sales_fact(
    spark: SparkSession, t: SourceTables, since: dt.datetime, root: str, orders_per_block: int = ORDERS_PER_BLOCK
) -> DataFrame:
    """Build the fact from rows recorded up to ``since``, stored by blocks of orders, and set the mark."""
    blocks = in_order_blocks(build_sales_fact(t, until=since), orders_per_block)
    publish_table(spark, blocks, "sales_fact", root, partition_by=["order_block"])
    record_high_water(spark, "sales_fact", since, root)
    return stored_fact(spark)


def stored_fact(spark: SparkSession) -> DataFrame:
    """The rows of table ``sales_fact`` in the columns of the fact."""
    return spark.table("sales_fact").select(*SALES_FACT.fieldNames())


def merge_sales_fact(spark: SparkSession, t: SourceTables, root: str, orders_per_block: int = ORDERS_PER_BLOCK) -> DataFrame:
    """Merge header and line rows recorded after the mark into sales_fact.

    Only blocks with affected orders are written: those of changed headers, and
    those that a changed line is or was in (a line may move). Their rows are
    rebuilt from the feeds, not from what is stored, up to the new mark. So a
    merge that stopped anywhere is made good by running it again."""
    mark = read_high_water(spark, "sales_fact")
    if mark is None:
        raise RuntimeError("sales_fact has no high-water mark; run initial_sales_fact first")
    header_changes = t.order_header.where(F.col("modified_date") > _moment(mark))
    detail_changes = t.order_detail.where(F.col("modified_date") > _moment(mark))
    new_mark = _max_modified(header_changes, detail_changes)
    if new_mark is None:
        return stored_fact(spark)

    block = _order_block(orders_per_block).alias("order_block")
    header = t.order_header.where(F.col("modified_date") <= _moment(new_mark)).select("*", block)
    detail = t.order_detail.where(F.col("modified_date") <= _moment(new_mark)).select("*", block)
    versions = detail.select("line_id", "order_block").join(detail_changes.select("line_id").distinct(), "line_id", "left_semi")
    touched = written(header_changes.select(block).unionByName(versions.select("order_block")).distinct(), "touched-blocks")

    ever_inside = detail.join(touched, "order_block", "left_semi").select("line_id").distinct()
    lines = marts.current_order_lines(detail.join(ever_inside, "line_id", "left_semi")).join(touched, "order_block", "left_semi")
    orders = marts.current_orders(header.join(touched, "order_block", "left_semi"))
    fresh = conform(marts.sales_fact(orders, marts.repair_offers(lines), t.territory, t.offer), SALES_FACT)
    overwrite_partitions(in_order_blocks(fresh, orders_per_block), current_location(spark, "sales_fact"), ["order_block"])
    spark.sql("MSCK REPAIR TABLE sales_fact")
    spark.catalog.refreshTable("sales_fact")
    record_high_water(spark, "sales_fact", new_mark, root)
    return stored_fact(spark)


def upsert_sales_fact(
    spark: SparkSession, t: SourceTables, since: dt.datetime = DEFAULT_SINCE, root: str | None = None
) -> DataFrame:
    """Load the fact as of ``since``, then merge everything recorded later."""
    root = root or table_root(spark)
    initial_sales_fact(spark, t, since, root)
    return merge_sales_fact(spark, t, root)


def initial_price_ranges(spark: SparkSession, t: SourceTables, since: dt.datetime, root: str) -> DataFrame:
    history = t.price_history.where(F.col("modified_date") <= _moment(since))
    publish_table(spark, conform(price_ranges(history), PRICE_RANGES), "price_ranges_table", root)
    record_high_water(spark, "price_ranges_table", since, root)
    return spark.table("price_ranges_table")


def merge_price_ranges(spark: SparkSession, t: SourceTables, root: str) -> DataFrame:
    """Recompute the ranges of products whose history changed after the mark,
    from their whole history, and keep all other products' ranges."""
    mark = read_high_water(spark, "price_ranges_table")
    if mark is None:
        raise RuntimeError("price ranges have no high-water mark; run initial_price_ranges first")
    changes = t.price_history.where(F.col("modified_date") > _moment(mark))
    new_mark = _max_modified(changes)
    if new_mark is None:
        return spark.table("price_ranges_table")
    changed = changes.select("product_id").distinct()
    history = t.price_history.where(F.col("modified_date") <= _moment(new_mark))
    fresh = conform(price_ranges(history.join(changed, "product_id", "left_semi")), PRICE_RANGES)
    merged = spark.table("price_ranges_table").join(changed, "product_id", "left_anti").unionByName(fresh)
    publish_table(spark, merged, "price_ranges_table", root)
    record_high_water(spark, "price_ranges_table", new_mark, root)
    return spark.table("price_ranges_table")


def incremental_price_ranges(
    spark: SparkSession, t: SourceTables, since: dt.datetime = DEFAULT_SINCE, root: str | None = None
) -> DataFrame:
    """Build ranges as of ``since``, then refresh the products changed later."""
    root = root or table_root(spark)
    initial_price_ranges(spark, t, since, root)
    return merge_price_ranges(spark, t, root)
