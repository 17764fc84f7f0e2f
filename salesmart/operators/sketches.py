"""Heavy hitters with bounded memory: a mergeable frequent-items summary.

Each task folds its rows, batch by batch, into a summary of at most
``capacity`` (item, weight) counters (the Misra-Gries summary, extended to
weighted items): when the summary overflows, the (capacity+1)-th largest
weight is subtracted from every counter and counters that drop to zero or
below are removed. Summaries of all tasks are then merged the same way with a
Spark aggregate. Every estimate is below the true weight by at most
total / (capacity + 1), so any item holding more than that share is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.sources.scratch import written


def _prune(items: np.ndarray, weights: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    if len(items) <= capacity:
        return items, weights
    cut = np.partition(weights, len(weights) - capacity - 1)[len(weights) - capacity - 1]
    kept = weights - cut
    mask = kept > 0
    return items[mask], kept[mask]


def _summarise(batches: Iterator[pd.DataFrame], item: str, weight: str, capacity: int) -> Iterator[pd.DataFrame]:
    items = np.empty(0, dtype=np.int64)
    weights = np.empty(0, dtype=np.int64)
    for batch in batches:
        grouped = batch.groupby(item, sort=False)[weight].sum()
        both = pd.concat([pd.Series(weights, index=items), grouped]).groupby(level=0).sum()
        items, weights = _prune(both.index.to_numpy(np.int64), both.to_numpy(np.int64), capacity)
    yield pd.DataFrame({item: items, "weight": weights})


def frequent_items(df: DataFrame, item: str, weight: str, capacity: int) -> DataFrame:
    """Summary of the heaviest ``item`` values by summed ``weight``: at most
    ``capacity`` rows of (item, est_weight), each estimate within
    total / (capacity + 1) below the exact sum."""
    schema = f"{item} long, weight long"
    local = df.select(F.col(item).cast("long"), F.col(weight).cast("long")).mapInPandas(
        lambda it: _summarise(it, item, weight, capacity), schema
    )
    # Stored, as both the cut and the result read it: ``df`` is read once.
    merged = written(local.groupBy(item).agg(F.sum("weight").alias("weight")), "frequent-items")
    # The merged counters are pruned once more at the (capacity+1)-th largest.
    cut_row = merged.orderBy(F.col("weight").desc()).offset(capacity).limit(1).collect()
    cut = cut_row[0]["weight"] if cut_row else 0
    return merged.select(item, (F.col("weight") - F.lit(cut)).alias("est_weight")).where(F.col("est_weight") > 0)
