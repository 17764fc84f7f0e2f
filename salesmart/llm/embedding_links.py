"""Links between near-equal embeddings of one label, by PCA-ordered tiles.

Vectors are scaled to length one and turned so that their leading dimensions
hold most of the variance. Two vectors with a high cosine are close in every
dimension, so the first one deals the vectors of a label into cells, and only
equal and neighbouring cells meet. There, products are summed over the leading
dimensions first. What the rest can add is bounded by the product of the two
remaining lengths, and pairs that can't reach the threshold are dropped. The
pairs that remain are decided by their cosine over the stored vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.links import Links
from salesmart.operators.graph import connected_components
from salesmart.sources.scratch import written

TILE_ROWS, STRIP_ROWS = 8192, 256


def _matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column of equal lengths, as doubles."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each length of vectors, an orthogonal matrix whose first columns hold most variance.

    Every task sums its vectors' products, so a matrix of the vectors' length
    squared is all that reaches the driver.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch.column(1).to_numpy()
            for d in np.unique(sizes):
                x = _unit(_matrix(batch.column(0).filter(pa.array(sizes == d))))
                total[d] = total.get(d, 0) + x.T @ x
        for d, gram in total.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(d * d, d)), pa.array(np.arange(d * d)), pa.array(gram.ravel())], ["dims", "at", "total"])

    rows = vectors.select("embedding", F.col("dims").cast("long")).mapInArrow(sums, "dims long, at long, total double")
    grams: dict[int, np.ndarray] = {}
    for r in rows.groupBy("dims", "at").agg(F.sum("total").alias("total")).toLocalIterator():
        grams.setdefault(r.dims, np.zeros(r.dims * r.dims))[r["at"]] = r.total
    return {d: np.linalg.eigh(g.reshape(d, d))[1][:, ::-1] for d, g in grams.items()}


def near_pairs(x: np.ndarray, y: np.ndarray, turn: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``x`` and ``y`` whose cosine is at least ``threshold``, strip by strip."""
    x, y = _unit(x), _unit(y)
    px, py = x @ turn, y @ turn
    d = x.shape[1]
    lead = min(d, max(4, d // 4))
    stops = [*range(lead, d, max(1, lead)), d]
    left = lambda p, k: np.sqrt(np.maximum((p[:, k:] ** 2).sum(axis=1), 0))
    rest_x, rest_y = ({k: left(p, k) for k in stops} for p in (px, py))
    for at in range(0, len(x), STRIP_ROWS):
        strip = slice(at, at + STRIP_ROWS)
        product = px[strip, :lead] @ py[:, :lead].T
        a, b = np.nonzero(product + np.outer(rest_x[lead][strip], rest_y[lead]) >= threshold - 1e-9)
        product, a = product[a, b], a + at
        for k, to in zip(stops, stops[1:]):
            product = product + np.einsum("ij,ij->i", px[a, k:to], py[b, k:to])
            able = product + rest_x[to][a] * rest_y[to][b] >= threshold - 1e-9
            a, b, product = a[able], b[able], product[able]
        exact = np.einsum("ij,ij->i", x[a], y[b]) >= threshold
        yield a[exact], b[exact]


def _met(classes: DataFrame) -> DataFrame:
    """Every vector once for each pair of tiles that it must be compared in."""
    place = ["label", "dims", "cell"]
    tiles = classes.groupBy(*place).agg(F.ceil(F.count("*") / TILE_ROWS).alias("tiles"))
    near = F.explode(F.array(*(F.struct(F.lit(i).alias("step"), (F.col("cell") + i).alias("cell")) for i in (-1, 0, 1)))).alias("near")
    # For each cell, the tiles of itself and its neighbours.
    others = tiles.select("label", "dims", "tiles", near).select(
        "label", "dims", (F.col("near.cell")).alias("cell"), (-F.col("near.step")).alias("step"), F.col("tiles").alias("others")
    )
    own = F.pmod(F.xxhash64("vec_id"), "tiles")
    seen = classes.join(tiles, place).withColumn("own", own).join(others, place)
    seen = seen.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("others") - 1)))
    first = (F.col("step") > 0) | ((F.col("step") == 0) & (F.col("own") <= F.col("other")))
    return seen.select(
        "label", "dims", F.least("cell", F.col("cell") + F.col("step")).alias("cell"), F.abs("step").alias("apart"),
        F.when(first, F.col("own")).otherwise(F.col("other")).alias("tile_a"),
        F.when(first, F.col("other")).otherwise(F.col("own")).alias("tile_b"),
        first.alias("first"), "vec_id", "copies", "embedding",
    )


def embedding_groups(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link the vectors of one label whose cosine, in double precision, is ``threshold`` or more.

    ``vectors`` has vec_id (an integer), embedding and label. Returns one row
    per row: vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable over links) and kept (it leads its component).

    A vector is linked with nothing if it or its label is null, if it is zero
    or empty, or if it holds nulls, NaN or infinity. Vectors of different
    lengths aren't linked. Equal vectors are compared once, and each counts.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    x = F.col("embedding")
    sound = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    usable = F.col("label").isNotNull() & F.forall(x, sound) & F.exists(x, lambda v: v != 0)
    usable = F.coalesce(usable, F.lit(False))
    same = vectors.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    same = written(same.withColumn("dims", F.size("embedding")), "embedding-classes")
    axes = principal_axes(same)
    width = (2 - 2 * threshold) ** 0.5 + 1e-6

    @F.pandas_udf("long")
    def cell(embedding):
        import pandas as pd

        def of(v: np.ndarray) -> int:
            return int(np.floor(_unit(np.asarray(v, dtype=np.float64)[None, :])[0] @ axes[len(v)][:, 0] / width))

        return pd.Series([of(v) for v in embedding], dtype="int64")

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        first, ids, copies = (group[c].to_numpy() for c in ("first", "vec_id", "copies"))
        everything = _matrix(group["embedding"].chunk(0))
        apart, tile_a, tile_b = (key[i].as_py() for i in (3, 4, 5))
        links, alone = Links(ids, copies), not apart and tile_a == tile_b
        a_rows = np.flatnonzero(first)
        b_rows = a_rows if alone else np.flatnonzero(~first)
        if len(a_rows) and len(b_rows):
            for a, b in near_pairs(everything[a_rows], everything[b_rows], axes[everything.shape[1]], threshold):
                if alone:
                    a, b = a[a < b], b[a < b]
                links.add(a_rows[a], b_rows[b])
        return pa.table(dict(zip(("vec_id", "links", "root"), links.summary())))

    placed = _met(same.where("vec_id is not null").withColumn("cell", cell("embedding")))
    found = placed.groupBy("label", "dims", "cell", "apart", "tile_a", "tile_b").applyInArrow(compare, "vec_id long, links long, root long")
    found = written(found, "embedding-links")
    groups = connected_components(found.select("vec_id"), found.select(F.col("vec_id").alias("src"), F.col("root").alias("dst")), "vec_id")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links")).join(groups, "vec_id")
    judged = same.join(links, "vec_id", "left").select(
        "label", "embedding", F.coalesce("component", "vec_id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    component = F.coalesce("component_id", "vec_id")
    return vectors.join(judged, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
