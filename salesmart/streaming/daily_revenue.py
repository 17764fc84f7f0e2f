"""Daily revenue per territory, maintained from the order-line stream.

A line can be corrected later, and a correction must replace the line's
earlier contribution. Each micro-batch therefore stores its line versions and
the change they make to the revenue of their orders: what its lines count for
now, less what they counted for before this batch. Revenue is the sum of all changes, so a
batch reads only the earlier versions of its own lines. A batch that runs again
after a stop compares with the batches before it and replaces its changes, so nothing
counts twice, and late lines of any age are applied.

Order headers and territories are looked up when the revenue is read. A header
that arrives or changes after its lines, even while the query runs, takes
effect at the next read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesmart.operators.lookups import enrich
from salesmart.operators.versions import latest_per_key
from salesmart.plans import marts
from salesmart.streaming.batches import finish, read_batches, rows_with, write_batch
from salesmart.streaming.feeds import DEFAULT_FILES_PER_TRIGGER, read_feed_stream

REVENUE = T.DecimalType(35, 6)

LINE_VERSIONS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("modified_date", T.TimestampNTZType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("line_total", T.DecimalType(25, 6)),
    ]
)
ORDER_CHANGES = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("line_count", T.LongType()),
        T.StructField("revenue", REVENUE),
    ]
)


def order_days(order_header: DataFrame, territory: DataFrame) -> DataFrame:
    """Day and territory name (NULL if unknown) of every current order that has a date."""
    orders = marts.current_orders(order_header).where(F.col("order_date").isNotNull())
    named = enrich(orders, territory, "territory_id", {"territory_name": "name"}, "territory")
    return named.select("order_id", F.col("order_date").cast("date").alias("order_date"), "territory_name")


def _summed(rows: DataFrame, *by: str) -> DataFrame:
    return rows.groupBy(*by).agg(F.sum("line_count").alias("line_count"), F.sum("revenue").cast(REVENUE).alias("revenue"))


def merge_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Store the line versions of one micro-batch and the revenue changes they make."""
    new = latest_per_key(batch.select(*LINE_VERSIONS.fieldNames()), "line_id")
    new = write_batch(new, f"{root}/order_detail", batch_id)
    stored = read_batches(batch.sparkSession, f"{root}/order_detail", LINE_VERSIONS)
    before = latest_per_key(rows_with(stored.where(F.col("batch") < batch_id).drop("batch"), new, "line_id"), "line_id")
    after = latest_per_key(before.unionByName(new), "line_id")

    def counted(lines: DataFrame, sign: int) -> DataFrame:
        return lines.select("order_id", F.lit(sign).alias("line_count"), (F.col("line_total") * sign).alias("revenue"))

    changes = _summed(counted(after, 1).unionByName(counted(before, -1)), "order_id")
    write_batch(changes.where("line_count <> 0 OR revenue <> 0"), f"{root}/order_changes", batch_id)


def start_daily_revenue_stream(
    spark: SparkSession,
    detail_folder: str,
    root: str,
    max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the query that keeps the revenue below the shared folder ``root`` current."""
    writer = (
        read_feed_stream(spark, detail_folder, "order_detail", max_files_per_trigger)
        .writeStream.option("checkpointLocation", f"{root}/_checkpoint")
        .foreachBatch(lambda batch, batch_id: merge_batch(batch, batch_id, root))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_daily_revenue(spark: SparkSession, root: str, order_header: DataFrame, territory: DataFrame) -> DataFrame:
    """The revenue kept below ``root``: one row per day and territory name with current lines."""
    changes = read_batches(spark, f"{root}/order_changes", ORDER_CHANGES)
    dated = changes.join(order_days(order_header, territory), "order_id")
    return _summed(dated, "order_date", "territory_name").where(F.col("line_count") > 0)


def catch_up_daily_revenue(
    spark: SparkSession,
    detail_folder: str,
    order_header: DataFrame,
    territory: DataFrame,
    root: str,
    max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
) -> DataFrame:
    """Apply every line file that has arrived, stop, and return the revenue."""
    finish(start_daily_revenue_stream(spark, detail_folder, root, max_files_per_trigger, available_now=True))
    return read_daily_revenue(spark, root, order_header, territory)
