"""Alerts for order lines recorded long after their order date.

Order lines arrive as a stream; the current order headers are a lookup. A
line version stamped more than ``days`` days after its order's date raises
one alert, appended as Parquet to an output folder. The alert key is
(line_id, modified_date): exact repeats of a row, in the same or a later
micro-batch, give one alert, because a batch leaves out what earlier ones wrote.
Each batch owns one folder of the output, which it replaces when it runs again
after a stop, so a restart neither repeats nor loses alerts.

Lines whose order has no known date yet wait beside the checkpoint; each start
of the query looks them up again among the headers that have arrived since.
Nothing is keyed on event time, so a line arriving years late still raises its
alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesmart.plans import marts
from salesmart.plans.quality import LATE_AFTER_DAYS
from salesmart.streaming.batches import finish, materialize, read_batches, read_or_empty, rows_with
from salesmart.streaming.feeds import DEFAULT_FILES_PER_TRIGGER, read_feed_stream

ALERTS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("modified_date", T.TimestampNTZType()),
        T.StructField("lag_days", T.IntegerType()),
    ]
)
WAITING = T.StructType([f for f in ALERTS.fields if f.name in ("line_id", "order_id", "modified_date")])
#: The output folder of alerts whose order was dated after their batch.
LATER_DATED = -1


def dated_orders(order_header: DataFrame) -> DataFrame:
    """Order id and date of every current order that has a date."""
    return (
        marts.current_orders(order_header)
        .where(F.col("order_date").isNotNull())
        .select("order_id", "order_date")
    )


def late_line_alerts(lines: DataFrame, orders: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """The alerts of a (streaming or static) frame of order_detail rows."""
    joined = lines.select("line_id", "order_id", "modified_date").join(orders, "order_id", "inner")
    late = joined.where(F.col("modified_date") > F.timestamp_add("DAY", F.lit(days), F.col("order_date")))
    return late.dropDuplicates(["line_id", "modified_date"]).select(
        "line_id",
        "order_id",
        "order_date",
        "modified_date",
        F.timestamp_diff("DAY", F.col("order_date"), F.col("modified_date")).cast("int").alias("lag_days"),
    )


def _unseen(alerts: DataFrame, out: str, batch_id: int | None = None) -> DataFrame:
    """Alerts that no other batch has written."""
    alerts = materialize(alerts)
    seen = read_batches(alerts.sparkSession, out, ALERTS)
    if batch_id is not None:
        seen = seen.where(F.col("batch") != batch_id)
    seen = rows_with(seen.select("line_id", "modified_date"), alerts, "line_id")
    return alerts.join(seen, ["line_id", "modified_date"], "left_anti").select(*ALERTS.fieldNames())


def alert_batch(batch: DataFrame, batch_id: int, orders: DataFrame, out: str, waiting: str, days: int) -> None:
    """Write the alerts of one micro-batch, and its lines whose order has no date yet."""
    lines = batch.select(*WAITING.fieldNames())
    lines.join(orders, "order_id", "left_anti").write.mode("overwrite").parquet(f"{waiting}/batch={batch_id}")
    _unseen(late_line_alerts(lines, orders, days), out, batch_id).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")


def alert_waiting_lines(spark: SparkSession, orders: DataFrame, out: str, waiting: str, days: int) -> None:
    """Alert on lines of earlier runs whose order has got its date since."""
    alerts = late_line_alerts(read_or_empty(spark, waiting, WAITING), orders, days)
    _unseen(alerts, out).write.mode("append").parquet(f"{out}/batch={LATER_DATED}")


def start_late_alert_stream(
    spark: SparkSession,
    detail_folder: str,
    order_header: DataFrame,
    out: str,
    checkpoint: str,
    days: int = LATE_AFTER_DAYS,
    max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start appending alerts to ``out``; progress and the lines that wait for
    their order's date are kept in ``checkpoint``. Both must be shared folders."""
    orders = materialize(dated_orders(order_header))
    waiting = f"{checkpoint.rstrip('/')}/waiting_lines"
    alert_waiting_lines(spark, orders, out, waiting, days)
    writer = (
        read_feed_stream(spark, detail_folder, "order_detail", max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: alert_batch(batch, batch_id, orders, out, waiting, days))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts written so far."""
    return read_batches(spark, out, ALERTS).drop("batch")


def catch_up_late_alerts(
    spark: SparkSession,
    detail_folder: str,
    order_header: DataFrame,
    out: str,
    checkpoint: str,
    days: int = LATE_AFTER_DAYS,
    max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
) -> DataFrame:
    """Alert on every line file that has arrived, stop, and return all alerts."""
    finish(
        start_late_alert_stream(
            spark, detail_folder, order_header, out, checkpoint, days, max_files_per_trigger, available_now=True
        )
    )
    return read_alerts(spark, out)
