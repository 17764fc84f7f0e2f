"""Spread order-level amounts (freight, tax) over the order's lines.

Freight goes to lines in proportion to weight times quantity; tax in
proportion to the line's share of the order subtotal.

The per-order weight sums are a partial aggregate per order (computed in
each map task before the shuffle) joined back to the lines with a left join,
which Catalyst drops for jobs that never read the freight. No order is ever gathered in one task: if one order carries a large
share of all lines, adaptive execution splits its partition of the lines
side and repeats the order's single totals row for each split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import round_money, scaled_units_times, truncated_share_units

#: Columns that hold an order's sums while its freight is dealt out.
TOTALS = {"_w": "weight_sum", "_wq": "weighted_qty_sum"}


def order_weight_totals(
    lines: DataFrame,
    order_key: str = "order_id",
    weight: str = "weight",
    quantity: str = "quantity",
) -> DataFrame:
    """Per order: ``weight_sum`` = sum of weight, ``weighted_qty_sum`` = sum of
    weight * quantity (NULL weights skipped, NULL when all are NULL) and
    ``line_count`` = number of lines."""
    return lines.groupBy(order_key).agg(
        F.sum(F.col(weight)).alias("weight_sum"),
        F.sum(F.col(weight) * F.col(quantity)).alias("weighted_qty_sum"),
        F.count(F.lit(1)).alias("line_count"),
    )


def with_freight_share(
    lines: DataFrame,
    amount: str = "order_freight",
    order_key: str = "order_id",
    weight: str = "weight",
    quantity: str = "quantity",
    output: str = "line_freight",
) -> DataFrame:
    """Add ``output``: the line's share of ``amount`` by weight * quantity.

    An order whose weights sum to 0 gives every line 0. Otherwise the share is
    weight * quantity / sum(weight * quantity) * amount, rounded half away from
    zero to four decimals; a NULL weight gives NULL.
    """
    with_totals = with_order_totals(lines, lines, order_key, weight, quantity)
    return with_totals.withColumn(output, freight_share(amount, weight, quantity)).drop(*TOTALS)


def with_order_totals(
    df: DataFrame, lines: DataFrame, order_key: str = "order_id", weight: str = "weight", quantity: str = "quantity"
) -> DataFrame:
    """``df`` (lines or orders) with the ``TOTALS`` of each order's ``lines``."""
    sums = order_weight_totals(lines, order_key, weight, quantity)
    return df.join(sums.select(order_key, *[F.col(c).alias(t) for t, c in TOTALS.items()]), on=order_key, how="left")


def freight_share(amount: str = "order_freight", weight: str = "weight", quantity: str = "quantity") -> "F.Column":
    """The line's share of ``amount``, given the ``TOTALS`` of its order."""
    share = F.col(weight) * F.col(quantity) / F.col("_wq") * F.col(amount)
    return F.when(F.col("_w") == 0, F.lit(0).cast("decimal(19,4)")).otherwise(round_money(share))


def tax_share(
    amount: str = "order_tax",
    part: str = "line_total",
    whole: str = "order_subtotal",
) -> "F.Column":
    """The line's tax: ``amount`` times (part / whole truncated toward zero to
    four decimals), rounded half away from zero to four decimals. A zero
    ``whole`` fails the job."""
    return scaled_units_times(F.col(amount), truncated_share_units(part, whole))
