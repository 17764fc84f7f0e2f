"""Clusters and hard negatives against plain loops over all vectors. All vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm.centroids import cluster_vectors, nearest
from salesmart.llm.hard_negatives import Block, hard_negatives

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<float>, label int, distance string, cluster string, dims string"


def _odd(d: int) -> list[tuple]:
    """Rows that hold nothing to compare, and repeated, zero and very large vectors."""
    return [
        (900, None, 1), (901, [], 1), (902, [0.5] * (d - 1), 1), (903, [NAN] + [0.1] * (d - 1), 1),
        (904, [INF] + [0.1] * (d - 1), 2), (905, [None] + [0.1] * (d - 1), 2), (906, [0.0] * d, 3), (907, [3e38] * d, 3),
    ]


def _frame(spark, rows):
    return spark.createDataFrame([(*r, "x", "x", "x") for r in rows], SCHEMA).repartition(5)


def _rows(n: int, d: int, seed: int = 3) -> list[tuple]:
    x = np.random.default_rng(seed).normal(size=(n, d)).astype(np.float32)
    x[n // 2 : n // 2 + n // 8] = x[0]
    return [(i, [float(v) for v in row], i % 4) for i, row in enumerate(x)]


def _whole(vector, d):
    bound = math.floor(math.sqrt(2**51 / d))
    return [max(-bound, min(bound, math.floor(256 * v))) for v in vector]


def test_clusters_equal_plain_k_means(spark):
    d, k = 8, 6
    rows = _rows(300, d) + _odd(d) + [(5, _rows(300, d)[5][1], 0)]
    kept = [(i, _whole(v, d)) for i, v, _ in rows if v is not None and len(v) == d and all(x is not None and math.isfinite(x) for x in v)]
    digest = lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest()
    centroids = [v for _, v in sorted(kept, key=lambda r: (digest(r[0]), r[1]))[:k]]
    apart = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    closest = lambda v: min(range(len(centroids)), key=lambda j: (apart(v, centroids[j]), j))
    for _ in range(3):
        won = [closest(v) for _, v in kept]
        members = [[v for w, (_, v) in zip(won, kept) if w == j] for j in range(k)]
        centroids = [[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members, centroids)]
    expected = [(i, closest(v), apart(v, centroids[closest(v)])) for i, v in kept]
    within = lambda j: sum(t for _, c, t in expected if c == j)
    name = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    expected = [(i, c, t, within(c), sum(r[2] for r in expected), name[c]) for i, c, t in expected]
    found = cluster_vectors(_frame(spark, rows), k=k, rounds=3, dims=d)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_nearest_centroid_prefers_the_smaller_number():
    centroids = np.array([[0.0, 0], [4, 0], [0, 4], [4, 0]])
    winners, apart = nearest(np.array([[2.0, 0], [2, 2], [3, 0], [0, 3]]), centroids)
    assert winners.tolist() == [0, 0, 1, 2] and apart.tolist() == [4, 8, 1, 1]


def test_few_or_no_vectors_to_cluster(spark):
    few = _frame(spark, _rows(8, 4)[:2])
    assert {r.distance for r in cluster_vectors(few, dims=4).collect()} == {0}
    assert cluster_vectors(few.limit(0), dims=4).count() == 0


def _plain_negatives(rows, anchors, d):
    usable = {}
    for i, v, label in rows:
        if v and label is not None and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = min(usable.get(i, (label, v)), (label, v))
    ids = sorted(usable)
    x = {i: np.array(_whole(usable[i][1], len(usable[i][1])), dtype=object) for i in ids}
    out = []
    for a in (i for i in ids if i % anchors == 0):
        same = [i for i in ids if i != a and len(x[i]) == len(x[a])]
        scored = sorted(((-int(x[a] @ x[i]), i) for i in same))
        for s, p in [r for r in scored if usable[r[1]][0] == usable[a][0]][:5]:
            fits = [(n, i) for n, i in scored if usable[i][0] != usable[a][0] and -50 * s <= -100 * n <= -95 * s]
            out += [(a, p, rank + 1, i, -s, -n) for rank, (n, i) in enumerate(fits[:3])]
    return out


@pytest.mark.parametrize("block_rows", [8192, 40])
def test_hard_negatives_equal_a_search_of_all_rows(spark, monkeypatch, block_rows):
    monkeypatch.setattr("salesmart.llm.hard_negatives.BLOCK_ROWS", block_rows)
    monkeypatch.setattr("salesmart.llm.hard_negatives.BLOCK_ANCHORS", max(7, block_rows // 4))
    d = 12
    rows = _rows(400, d) + _odd(d) + [(10, [1.0] * d, 2), (10, [1.0] * d, 2), (950, [0.5] * d, None), (955, [2.0, 1.0], 1), (960, [1.0, 1.0], 1), (965, [2.0, 0.4], 2)]
    expected = _plain_negatives(rows, 5, d)
    found = hard_negatives(_frame(spark, rows), F.col("vec_id") % 5 == 0).collect()
    assert len(expected) > 500
    assert sorted(map(tuple, found)) == sorted(expected)


def test_no_vectors_to_mine(spark):
    assert hard_negatives(_frame(spark, _rows(8, 4)).limit(0), F.lit(True)).count() == 0


def test_scan_drops_candidates_before_the_last_dimensions(monkeypatch):
    rng = np.random.default_rng(1)
    scale = np.geomspace(100, 1, 32)
    vectors = np.floor(rng.normal(size=(500, 32)) * scale)
    seen = []
    able = Block._able
    monkeypatch.setattr(Block, "_able", staticmethod(lambda lower, *rest: seen.append(len(lower)) or able(lower, *rest)))
    block = Block(np.arange(500), np.zeros(500), vectors)
    [(at, scores)] = block.best(vectors[0], np.ones(500, dtype=bool), np.array([[-(2**52), 2**52]]), 5)
    exact = vectors @ vectors[0]
    assert scores.tolist() == sorted(exact, reverse=True)[:5] and exact[at].tolist() == scores.tolist()
    assert seen[0] == 500 and seen[-1] < 50
