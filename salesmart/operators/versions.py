"""Current version of each key in a change feed.

The order feeds are change logs: a key can appear several times with growing
``modified_date``, and some rows are exact repeats. The current table keeps,
per key, the row with the latest ``modified_date``.

This is an aggregate, not a ranking window: per key, ``max(modified_date)``
and, for every other column, ``max_by(column, modified_date)``. Spark computes
it with a partial aggregation before the shuffle, so repeats and old versions
collapse inside each map task, and even a key (or a group of copies) holding a
large share of the feed never lands whole in one task. Because each column is
its own aggregate, Catalyst drops the ones a job never reads, together with
their columns in the Parquet scan, and fixed-width columns aggregate in a hash
table instead of by sorting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], version: str = "modified_date") -> DataFrame:
    """One row per ``key``: the row with the largest ``version``.

    Rows that tie on (key, version) must be identical, which holds for the
    order feeds; the result then does not depend on which copy survives.
    Columns keep their order and types.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c != version]
    latest = df.groupBy(*keys).agg(
        F.max(version).alias(version),
        *[F.max_by(c, version).alias(c) for c in rest],
    )
    return latest.select(*df.columns)


def latest_rows(df: DataFrame, key: str, version: str = "modified_date") -> DataFrame:
    """The rows of ``latest_per_key``, for readers that need every column of ``df``.

    The other columns travel as one value with one ``version``, not as one
    aggregate each with its own, so about half as much data is moved. Spark
    can't leave out columns of that value: select what is needed first.
    """
    rest = [c for c in df.columns if c not in (key, version)]
    latest = df.groupBy(key).agg(F.max(version).alias(version), F.max_by(F.struct(*rest), version).alias("_row"))
    return latest.select(*[F.col("_row").getField(c).alias(c) if c in rest else c for c in df.columns])
