"""Mixing sources to target weights over the course of a training run.

Each source has a weight schedule over training progress, from 0 to 1. Its
integral decides how many words the source gives. Inverting the schedule's
cumulative demand gives every document of the source a position in the run:
where the weight is high, the source's documents lie close together. Sorting by
position puts the mix in training order.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.names import unused
from salesmart.sources.scratch import written

Schedule = Sequence[tuple[float, float]]
#: Rising weights for the third source of three, falling ones for the first; they average 1, 2 and 3.
FADE_IN_AND_OUT: tuple[Schedule, ...] = (((0.0, 1.5), (1.0, 0.5)), ((0.0, 2.0), (1.0, 2.0)), ((0.0, 2.0), (1.0, 4.0)))
WORD = r"[^\x20\x09-\x0D]+"
BLOCK_ROWS = 10_000


def total_weight(schedule: Schedule) -> float:
    """The integral of a schedule that is linear between its (progress, weight) points."""
    t, w = np.array(schedule, dtype=float).T
    return float(np.trapezoid(w, t))


def positions(schedule: Schedule, share: np.ndarray) -> np.ndarray:
    """The progress at which ``share`` of the schedule's total demand has been met."""
    t, w = np.array(schedule, dtype=float).T
    met = np.concatenate([[0], np.cumsum(np.diff(t) * (w[1:] + w[:-1]) / 2)])
    left = np.clip(share, 0, 1) * met[-1]
    i = np.clip(np.searchsorted(met, left, side="right") - 1, 0, len(t) - 2)
    slope, left = (w[i + 1] - w[i]) / (t[i + 1] - t[i]), left - met[i]
    # Solves w*x + slope*x*x/2 = left in the form that also holds for a slope of 0.
    root = np.sqrt(np.maximum(w[i] ** 2 + 2 * slope * left, 0))
    return t[i] + np.where(left > 0, 2 * left / np.maximum(w[i] + root, 1e-300), 0)


def source_targets(sizes: Sequence[int], weights: Sequence[float], most_repeats: float) -> list[float]:
    """Words each source gives: shares of all words by weight, at most ``most_repeats`` times its size.

    What a source can't give is shared among the others by weight.
    """
    targets, open_sources, left = [0.0] * len(sizes), {i for i, w in enumerate(weights) if w > 0}, float(sum(sizes))
    while open_sources:
        unit = left / sum(weights[i] for i in open_sources)
        over = {i for i in open_sources if unit * weights[i] > most_repeats * sizes[i]}
        for i in over or open_sources:
            targets[i] = float(most_repeats * sizes[i]) if over else unit * weights[i]
        if not over:
            break
        left -= sum(targets[i] for i in over)
        open_sources -= over
    return targets


def _laid_out(docs: DataFrame, schedules: Sequence[Schedule], most_repeats: int) -> DataFrame:
    """The documents of each source laid end to end in an order by hash.

    ``start`` has the words before a document. Sources are dealt into blocks of
    about ``BLOCK_ROWS`` rows, with ``before`` words before one and
    ``block_size`` in it, so that no task orders a whole source.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    key = F.xxhash64("doc_id", "source", "text")
    sized = written(docs.select("doc_id", "source", key.alias("row_key"), size.alias("size")), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sources.sort(key=lambda r: (r.source is None, r.source))
    weights = [total_weight(schedules[i % len(schedules)]) for i in range(len(sources))]
    targets = source_targets([r["size"] for r in sources], weights, most_repeats)
    table = docs.sparkSession.createDataFrame(
        [(i, r.source, r["size"], t, -(-r.n // BLOCK_ROWS)) for i, (r, t) in enumerate(zip(sources, targets))],
        "source_number int, name string, source_size long, target double, blocks long",
    )
    rows = sized.join(table, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    rows = rows.withColumn("block", F.pmod("row_key", "blocks"))
    place = ["source_number", "block"]
    blocks = rows.groupBy(*place).agg(F.sum("size").alias("block_size"))
    before = F.sum("block_size").over(Window.partitionBy("source_number").orderBy("block")) - F.col("block_size")
    order = Window.partitionBy(*place).orderBy(F.xxhash64("row_key"), "row_key").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("inside", F.sum("size").over(order) - F.col("size")).join(blocks.select(*place, "block_size", before.alias("before")), place)
    return rows.withColumn("start", F.col("before") + F.col("inside")).drop("block", "blocks", "inside")


def mix_plan(docs: DataFrame, schedules: Sequence[Schedule] = FADE_IN_AND_OUT, most_repeats: int = 3) -> DataFrame:
    """How often every document of ``docs`` (doc_id, source, text) is read, and when its source comes to it.

    The sources, in order of their names with null last, take the ``schedules``
    in turn. Returns doc_id, source, row_key (a hash of the row), size (words),
    source_number, source_size, target, copies, and starts (for each copy, the
    words that the source gives before it). Only some numbers per source reach
    the driver.

    All documents of a source are read as often as the target allows. For what
    then remains, they are read in an order by hash; where the words run out,
    within one block, those that still fit are taken, more than once if the
    block has too few. Documents without words are
    never read. Equal rows are read apart.
    """
    laid = written(_laid_out(docs, schedules, most_repeats), "mix-order")
    full = F.least(F.floor(F.col("target") / F.greatest("source_size", F.lit(1))), F.lit(most_repeats)).cast("int")
    rounds = F.transform(F.sequence(F.lit(1), F.lit(most_repeats)), lambda k: (k - 1) * F.col("source_size") + F.col("start"))
    laid = laid.withColumns({"copies": F.when(F.col("size") > 0, full).otherwise(0), "rest": F.col("target") - full * F.col("source_size") - F.col("before")})
    last_block = (F.col("rest") >= 0) & (F.col("rest") < F.col("block_size"))
    whole = (F.col("rest") >= F.col("block_size")) & (F.col("size") > 0) & (F.col("copies") < most_repeats)
    laid = laid.withColumn("copies", F.col("copies") + (~last_block & whole).cast("int"))
    laid = laid.withColumn("starts", F.slice(rounds, 1, F.col("copies")).cast("array<double>"))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("start", kind="stable")
        left = rows["rest"].iloc[0]
        end, more = rows["target"].iloc[0], [[] for _ in range(len(rows))]
        for _ in range(most_repeats - rows["copies"].max()):
            for i, size in enumerate(rows["size"]):
                if 0 < size <= left:
                    more[i].append(end - left)
                    left -= size
        starts = [[*known, *new] for known, new in zip(rows["starts"], more)]
        return rows.assign(starts=starts, copies=np.array([len(s) for s in starts], dtype=np.int32))

    # Written, so that tasks which place the copies later need no second Python worker for this step.
    filled = written(laid.where(last_block).groupBy("source_number").applyInPandas(fill, laid.schema), "mix-last-blocks")
    return laid.where(~last_block).unionByName(filled).drop("rest", "before", "block_size")


def with_positions(plan: DataFrame, schedules: Sequence[Schedule] = FADE_IN_AND_OUT) -> DataFrame:
    """``plan`` with ``positions``: where in the run, from 0 to 1, each copy of a document is read, in order."""

    @F.pandas_udf("array<double>")
    def place(source: pd.Series, shares: pd.Series) -> pd.Series:
        copies = shares.map(len).to_numpy(dtype=int)
        share, turn = np.concatenate([np.zeros(0), *shares]), np.repeat(source.to_numpy() % len(schedules), copies)
        out = np.zeros(len(share))
        for i, s in enumerate(schedules):
            out[turn == i] = positions(s, share[turn == i])
        return pd.Series(np.split(out, np.cumsum(copies))[:-1], dtype=object)

    shares = F.transform("starts", lambda start: (start + F.col("size") / 2) / F.col("target"))
    return plan.withColumn("positions", place("source_number", shares))


def training_order(docs: DataFrame, plan: DataFrame, schedules: Sequence[Schedule] = FADE_IN_AND_OUT, position: str = "position") -> DataFrame:
    """The mix in training order: every document as often as ``plan`` takes it, with its ``position``.

    Partitions are ranges of position, and each is sorted. A column of the name
    that ``position`` gives is replaced.
    """
    key = unused(docs, "row_key")
    taken = with_positions(plan.where("copies > 0"), schedules).select(F.col("row_key").alias(key), F.explode("positions").alias(position))
    keyed = docs.drop(position).withColumn(key, F.xxhash64("doc_id", "source", "text")).dropDuplicates([key])
    return keyed.join(taken, key).drop(key).repartitionByRange(position).sortWithinPartitions(position)


def mixed_words(docs: DataFrame, schedules: Sequence[Schedule] = FADE_IN_AND_OUT) -> DataFrame:
    """The words the mix takes of each document and where in the run it reads them, in training order.

    Returns doc_id, size, source_size, target, taken (words, repeats counted)
    and positions (one per copy). Partitions are ranges of the first position,
    and each is sorted. Documents that are never read come last.
    """
    placed = with_positions(mix_plan(docs, schedules), schedules)
    order = [F.get("positions", F.lit(0)).asc_nulls_last(), F.col("start"), F.col("row_key")]
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "size", "source_size", "target", taken, "positions")
