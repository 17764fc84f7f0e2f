"""Hard negatives for contrastive training, by a vertical scan of the vectors.

For each anchor the most similar vectors of its label are its positives. A hard
negative has another label and is almost, but not quite, as similar as a
positive: its score lies in a window below the positive's.

Vectors are compared in blocks that hold one column per dimension. An anchor
reads the dimensions in which it is largest first. What the rest can add to a
score lies between sums of the columns' least and greatest values. Candidates
that can't reach a window, or can't be among its best, leave the bitmap before
the remaining columns are read. Those that stay to the end have exact scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.integer_vectors import usable, whole_numbers
from salesmart.sources.scratch import written

BLOCK_ROWS, BLOCK_ANCHORS = 8192, 2048
TASK_PAIRS, MOST_TASKS = 1 << 21, 20_000
ANY_SCORE = 2**52
_PAIR = "anchor_id long, positive_id long, vec_id long, score long"


class Block:
    """Vectors as columns, one per dimension, with each column's range."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels = ids, labels
        # Whole numbers below 2**24 are exact in single precision, and no sum exceeds the squared length of a vector.
        small = (vectors * vectors).sum(axis=1).max() < 2**24
        self.columns = np.ascontiguousarray(vectors.T, dtype=np.float32 if small else np.float64)
        self.low, self.high = vectors.min(axis=0), vectors.max(axis=0)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each window (least and greatest score) the ``k`` best ``allowed`` rows in it, with their scores."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])[:, order]
        # What the columns from each place on add at least and at most.
        least, most = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in (ends.min(axis=0), ends.max(axis=0)))
        d = len(order)
        stops = [*range(d // 2, d, max(1, d // 8)), d]
        anchor = anchor.astype(self.columns.dtype if (anchor @ anchor) < 2**24 else np.float64)
        alive, scores, at = np.arange(len(self.ids)), np.zeros(len(self.ids), dtype=anchor.dtype), 0
        for stop in stops:
            for i in order[at:stop]:
                column = self.columns[i]
                scores += anchor[i] * (column if len(alive) == len(column) else column[alive])
            if not at:
                alive, scores = alive[allowed], scores[allowed]
            able = self._able(scores + least[stop], scores + most[stop], windows, k)
            alive, scores, at = alive[able], scores[able], stop
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            first = inside[np.lexsort((self.ids[alive[inside]], -scores[inside]))[:k]]
            yield alive[first], scores[first]

    @staticmethod
    def _able(lower: np.ndarray, upper: np.ndarray, windows: np.ndarray, k: int) -> np.ndarray:
        """Which candidates, whose scores lie between ``lower`` and ``upper``, may be among the best ``k`` of a window."""
        if not len(lower):
            return np.zeros(0, dtype=bool)
        width, floors = upper[0] - lower[0], []
        for low, high in windows:
            # Only a window wider than what is left to read can hold rows for certain.
            certain = lower[(lower >= low) & (upper <= high)] if high - low >= width else lower[:0]
            floors.append(max(low, np.partition(certain, -k)[-k]) if len(certain) > k else low)
        return (upper >= min(floors)) & (lower <= windows[:, 1].max())


def _scan(rows: DataFrame, anchors: DataFrame, place: list[str], same_label: bool, k: int) -> DataFrame:
    """For each window of each anchor the ``k`` best rows of its own or of other labels.

    Rows and anchors that agree in the columns ``place`` meet, block by block.
    Only an anchor's best of each block go on, so no task gathers a whole label.
    """
    n = lambda df, size, name: df.groupBy(*place).agg(F.count("*").alias(f"n_{name}"), F.ceil(F.count("*") / size).alias(name))
    sizes = n(rows, BLOCK_ROWS, "blocks").join(n(anchors, BLOCK_ANCHORS, "chunks"), place)
    # Blocks are small but slow to compare, so tasks are dealt by pairs of vectors, not by bytes.
    pairs = sizes.agg(F.sum(F.col("n_blocks").cast("double") * F.col("n_chunks"))).first()[0] or 0
    deal = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    columns = [*place, "block", "chunk", "vec_id", "label_", "vector", "windows"]
    rows = rows.withColumn("windows", F.lit(None).cast(anchors.schema["windows"].dataType))
    rows, anchors = (df.withColumn("label_", F.col("label")).join(sizes, place) for df in (rows, anchors))
    placed = (
        rows.withColumn("block", deal("blocks")).withColumn("chunk", every("chunks")).select(*columns)
        .unionByName(anchors.withColumn("chunk", deal("chunks")).withColumn("block", every("blocks")).select(*columns))
    )

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, labels = group["vec_id"].to_numpy(), group["label_"].to_numpy()
        vectors = group["vector"].chunk(0).flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
        is_row = np.asarray(group["windows"].is_null())
        found: list[np.ndarray] = [np.zeros((0, 4), dtype=np.int64)]
        if is_row.any():
            block = Block(ids[is_row], labels[is_row], vectors[is_row])
            for i in np.flatnonzero(~is_row):
                wanted = np.array([(w["positive_id"], w["low"], w["high"]) for w in group["windows"][int(i)].as_py()], dtype=np.int64)
                allowed = ((block.labels == labels[i]) == same_label) & (block.ids != ids[i])
                for positive, (at, scores) in zip(wanted[:, 0], block.best(vectors[i], allowed, wanted[:, 1:], k)):
                    found.append(np.column_stack([np.full(len(at), ids[i]), np.full(len(at), positive), block.ids[at], scores.astype(np.int64)]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "vec_id", "score"), np.concatenate(found).T)))

    tasks = min(MOST_TASKS, 1 + int(pairs / TASK_PAIRS))
    found = placed.repartition(tasks, *place, "block", "chunk").groupBy(*place, "block", "chunk").applyInArrow(compare, _PAIR)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256
) -> DataFrame:
    """Mine hard negatives for the rows of ``vectors`` (vec_id, an integer; embedding; label, an integer) where ``is_anchor``.

    A score is the inner product of two vectors whose components are multiplied
    by ``scale`` and rounded down. An anchor's positives are the ``positives``
    other rows of its label with the highest scores. For each of them the first
    ``negatives`` rows of other labels are returned whose score is between
    ``least`` and ``most`` percent of the positive's. Of equal scores the smaller
    vec_id comes first.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. Rows take no part if their vec_id, label or vector is
    null or if a component is null, NaN or infinite. Of rows that share a vec_id
    only the one with the smallest label and vector counts. Vectors of different
    lengths aren't compared. Other columns are ignored.
    """

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("dims").to_numpy()
            for d in np.unique(sizes):
                part = batch.filter(pa.array(sizes == d))
                x = part.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(len(part), d)
                ends = pa.array(np.arange(len(part) + 1) * d, pa.int32())
                vector = pa.ListArray.from_arrays(ends, pa.array(whole_numbers(x, scale).astype(np.int32).ravel()))
                columns = [*(part.column(c) for c in ("vec_id", "label", "dims", "is_anchor")), vector]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "dims", "is_anchor", "vector"])

    sound = vectors.where(usable("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    sound = sound.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", F.size("embedding").alias("dims"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")
    )
    one = F.min(F.struct("label", "embedding", "dims", "is_anchor")).alias("row")
    unique = sound.groupBy("vec_id").agg(one).select("vec_id", "row.*").where("dims > 0")
    rows = written(unique.mapInArrow(whole, "vec_id long, label long, dims int, is_anchor boolean, vector array<int>"), "whole-vectors")

    window = lambda positive, low, high: F.struct(F.col(positive).alias("positive_id") if positive else F.lit(0).cast("long").alias("positive_id"), low.alias("low"), high.alias("high"))
    anything = F.array(window(None, F.lit(-ANY_SCORE).cast("long"), F.lit(ANY_SCORE).cast("long")))
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    near = _scan(rows, anchors.withColumn("windows", anything), ["dims", "label"], True, positives)
    near = written(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # A positive with a score below 0 has no scores between two shares of its own.
    low, high = F.expr(f"({least} * positive_score + 99) div 100"), F.expr(f"({most} * positive_score) div 100")
    windows = near.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window("positive_id", low, high)).alias("windows"))
    far = _scan(rows, anchors.join(windows, "vec_id"), ["dims"], False, negatives)
    return far.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
