"""Connected components of an undirected graph held as DataFrames.

The edges are rewritten until every component is a star around its smallest
node. A step links the larger neighbours of each node to its smallest one, then
does the same with the smaller neighbours. The distance to the centre shrinks by
a factor with every round, so even a long chain takes only a few of them. Rounds
are joins and aggregates with partial sums, so a node with many neighbours is
shared by many tasks, and each round's edges are written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.sources.scratch import written


def _linked_to_smallest(edges: DataFrame) -> DataFrame:
    """Each edge's far end (``dst``) and the smallest of ``src`` and its neighbours."""
    smallest = edges.groupBy("src").agg(F.least("src", F.min("dst")).alias("root"))
    return edges.join(smallest, "src")


def _round(edges: DataFrame) -> DataFrame:
    """One step over the larger and one over the smaller neighbours."""
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    larger = (
        _linked_to_smallest(edges.unionByName(back))
        .where("dst > src")
        .select(F.col("dst").alias("src"), F.col("root").alias("dst"))
        .distinct()
    )
    near = _linked_to_smallest(larger)
    own = near.select("src", F.col("root").alias("dst"))
    return near.select(F.col("dst").alias("src"), F.col("root").alias("dst")).unionByName(own).where("src > dst").distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node") -> DataFrame:
    """``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst``.
    Returns (node, component) with component = smallest node id reachable."""
    links = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    links = written(links.where("src > dst").distinct(), "component-edges")
    state = F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))
    before = links.agg(*state).first()
    while before[0]:
        links = written(_round(links), "component-edges")
        after = links.agg(*state).first()
        if after == before:
            break
        before = after
    named = nodes.select(F.col(node).alias("src")).distinct()
    return named.join(links, "src", "left").select(F.col("src").alias(node), F.coalesce("dst", "src").alias("component"))
