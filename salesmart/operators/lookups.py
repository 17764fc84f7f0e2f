"""Lookups that enrich a table with columns of a small keyed table.

The source system fills names in with ``UPDATE ... FROM ... JOIN``: rows are
never dropped or added, unmatched rows keep NULL, and a matched NULL value is
taken as it is. A left join to a lookup with unique keys does exactly that.

A key that occurs twice in a lookup would duplicate rows, so the lookup is
checked inside the plan: it is grouped by key (a tiny aggregate) and a key
seen twice raises an error when the join is executed. No separate job runs
at plan time.

Whether a lookup is broadcast is left to Spark's planner: it broadcasts a side
whose estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and
otherwise uses a sort-merge join, and adaptive execution re-decides with the
sizes measured at runtime. The small fixed lookups are always broadcast that
way; a growing table (the product dimension) falls back to a shuffle join,
whose hot keys adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def checked_lookup(lookup: DataFrame, key: str, columns: dict[str, str], name: str) -> DataFrame:
    """Project ``lookup`` to ``key`` and the renamed ``columns`` (new name ->
    lookup column). Executing a join with the result fails if a key repeats."""
    grouped = lookup.groupBy(key).agg(
        F.count(F.lit(1)).alias("_copies"),
        *[F.first(F.col(src)).alias(dst) for dst, src in columns.items()],
    )
    guarded_key = F.when(
        F.col("_copies") > 1,
        F.raise_error(F.concat(F.lit(f"{name}: repeated {key} "), F.col(key).cast("string"))),
    ).otherwise(F.col(key))
    return grouped.select(guarded_key.cast(lookup.schema[key].dataType).alias(key), *columns.keys())


def enrich(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    columns: dict[str, str],
    name: str,
    on: str | None = None,
) -> DataFrame:
    """Left-join ``df`` (column ``on``, default ``key``) to the checked lookup,
    adding ``columns`` after the existing ones. The row count never changes."""
    right = checked_lookup(lookup, key, columns, name)
    left_key = on or key
    if left_key != key:
        right = right.withColumnRenamed(key, left_key)
    joined = df.join(right, on=left_key, how="left")
    return joined.select(*df.columns, *columns.keys())
