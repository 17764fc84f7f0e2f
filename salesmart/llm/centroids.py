"""Clusters around centroids, with the nearest centroid found by a tournament of bisectors.

The points closer to one of two centroids lie on one side of the plane halfway
between them. Its normal and threshold are computed once for each pair of
centroids. A vector meets the centroids one by one, and the sign of a linear
test decides which of two stays in. After k - 1 tests the winner is the nearest.
All numbers are whole, so results don't depend on how Spark deals the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.integer_vectors import usable, whole_numbers
from salesmart.sources.scratch import written

STRIP_ROWS = 2048


def bisectors(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normals and thresholds for each pair (i, j): a vector is closer to j where normal @ vector exceeds the threshold."""
    squares = (centroids * centroids).sum(axis=1)
    return 2 * (centroids[None, :] - centroids[:, None]), squares[None, :] - squares[:, None]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smaller one of two as near, and its squared distance."""
    normals, thresholds = bisectors(centroids)
    winners = np.zeros(len(vectors), dtype=np.int64)
    for at in range(0, len(vectors), STRIP_ROWS):
        strip, won = vectors[at : at + STRIP_ROWS], winners[at : at + STRIP_ROWS]
        for j in range(1, len(centroids)):
            # Winners so far have smaller numbers than j, so they stay where the test gives 0.
            won[np.einsum("ij,ij->i", strip, normals[won, j]) > thresholds[won, j]] = j
    apart = vectors - centroids[winners]
    return winners, np.einsum("ij,ij->i", apart, apart).astype(np.int64)


def _rows(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().astype(np.float64).reshape(-1, dims)


def _first_centroids(vectors: DataFrame, k: int, dims: int) -> np.ndarray:
    """The ``k`` vectors with the smallest digests of their ids, in that order."""
    digest = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.select("vector", digest.alias("digest")).orderBy(F.col("digest").asc_nulls_last(), "vector").limit(k).collect()
    return np.array([r.vector for r in rows], dtype=np.float64).reshape(-1, dims)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean, rounded down, of the vectors nearest to it; one without vectors stays.

    A task returns at most one row per centroid, and their sums are exact.
    """
    k, dims = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, counts = np.zeros((k, dims), dtype=np.int64), np.zeros(k, dtype=np.int64)
        for batch in batches:
            rows = _rows(batch, dims)
            won = nearest(rows, centroids)[0]
            counts += np.bincount(won, minlength=k)
            for i in np.unique(won):
                total[i] += rows[won == i].sum(axis=0).astype(np.int64)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(list(total[used]), pa.list_(pa.int64()))], ["cluster", "n", "total"])

    parts = vectors.select("vector").mapInArrow(sums, "cluster long, n long, total array<long>")
    whole = "decimal(38,0)"
    added = parts.select("cluster", "n", F.posexplode("total").alias("at", "part")).groupBy("cluster", "at")
    moved = centroids.copy()
    for r in added.agg(F.sum("n").alias("n"), F.sum(F.col("part").cast(whole)).alias("total")).collect():
        moved[r.cluster, r["at"]] = int(r.total) // r.n
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256) -> DataFrame:
    """Cluster ``vectors`` (vec_id, an integer, and embedding) around ``k`` centroids.

    Only vectors of ``dims`` components without nulls, NaN and infinity take
    part. Their components times ``scale``, rounded down, are what is clustered.
    The centroids start at the vectors whose ids have the smallest digests, and
    move ``rounds`` times to the means of their vectors.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distance summed over the cluster and over all), and centroid_sha256 (a
    digest of the centroid's components). Equal rows each count. With fewer than
    ``k`` vectors there are as many centroids; without any, no rows. Other
    columns are ignored.
    """

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
            values = pa.array(whole_numbers(x, scale).astype(np.int32).ravel())
            ends = pa.array(np.arange(0, len(values) + 1, dims), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, values)], ["vec_id", "vector"])

    kept = vectors.where(usable("embedding") & (F.size("embedding") == dims)).select(F.col("vec_id").cast("long"), "embedding")
    kept = written(kept.mapInArrow(whole, "vec_id long, vector array<int>"), "whole-vectors")
    centroids = _first_centroids(kept, k, dims)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(kept, centroids)
    digests = [hashlib.sha256(",".join(str(int(v)) for v in c).encode()).hexdigest() for c in centroids]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            won, distance = nearest(_rows(batch, dims), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(won.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = written(kept.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    table = [(i, inertia.get(i, 0), sum(inertia.values()), digest) for i, digest in enumerate(digests)]
    named = vectors.sparkSession.createDataFrame(table, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
