"""Similarity join of documents on their word n-grams, by MinHash banding.

Documents whose sets of n-grams have a Jaccard similarity of at least a
threshold are linked. MinHash values are cut into bands; documents that agree
in a whole band are candidates, and the full n-gram sets decide.

Documents with equal sets form a class and are compared once. Candidate pairs
are not listed: the members of a band's bucket meet in one task, which returns
each member's number of links and the member it is joined with. A large bucket
is dealt into tiles, and pairs of tiles are separate tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrow_text import mixed, shingles, slices
from salesmart.llm.links import Links
from salesmart.llm.names import unused
from salesmart.operators.graph import connected_components
from salesmart.sources.scratch import written

TILE_MEMBERS, TILE_SHINGLES = 512, 1_000_000


def choose_bands(threshold: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows per band: the most selective that find a pair at ``threshold`` with ``recall``."""
    for rows in range(16, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if rows * bands <= most_hashes:
            return bands, rows
    raise ValueError("the recall needs more hashes than allowed")


def _signed(column: pa.Array, n: int, bands: int, rows: int) -> Iterator[tuple]:
    """For slices of texts: shingles, where each text's begin and end, and its band keys."""
    seeds = np.random.default_rng(5).integers(1, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for t in slices(pc.utf8_lower(column)):
        found, owners = shingles(t, n)
        bounds = np.searchsorted(owners, np.arange(len(t) + 1))
        filled = np.flatnonzero(np.diff(bounds))
        keys = np.zeros((len(t), bands), dtype=np.uint64)
        if len(filled):
            for k, seed in enumerate(seeds):
                least = np.minimum.reduceat((found ^ (seed >> np.uint64(7))) * seed, bounds[filled])
                keys[filled, k // rows] = mixed(keys[filled, k // rows] + least)
        yield found, bounds, keys


def row_key() -> Column:
    """A hash that tells rows apart, also those that share an id but not a text."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """doc_id, row_key, two hashes and the size of the document's n-gram set, and its band keys."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, firsts, seconds, keys = [], [], [], []
            for found, bounds, key in _signed(batch.column(2), n, bands, rows):
                sizes.append(np.diff(bounds))
                for out, values in ((firsts, mixed(found)), (seconds, mixed(found ^ np.uint64(0x5851F42D4C957F2D)))):
                    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values, dtype=np.uint64)])
                    out.append((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))
                keys.append(key.view(np.int64))
            if sizes:
                flat = np.concatenate(keys)
                lists = pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * bands, flat.ravel())
                columns = [*batch.columns[:2], *(pa.array(np.concatenate(x).astype(np.int64)) for x in (firsts, seconds, sizes)), lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_key", "set_a", "set_b", "n_shingles", "bands"])

    ids = docs.select("doc_id", row_key().alias("row_key"), "text")
    kind = ids.schema["doc_id"].dataType.simpleString()
    return ids.mapInArrow(of, f"doc_id {kind}, row_key long, set_a long, set_b long, n_shingles long, bands array<long>")


def _candidates(classes: DataFrame) -> DataFrame:
    """Members of every bucket that must be compared, once for each pair of tiles they are in.

    A bucket with the same members as one of an earlier band adds no pair and
    is left out.
    """
    members = classes.select("row_key", "copies", "n_shingles", F.posexplode("bands").alias("band", "key"))
    same = [F.bit_xor(F.xxhash64("row_key", F.lit(i))).alias(f"same{i}") for i in range(2)]
    buckets = members.groupBy("band", "key").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("weight"), *same).where("n > 1")
    buckets = buckets.groupBy("n", "same0", "same1").agg(F.min(F.struct("band", "key", "weight")).alias("b"))
    tiles = F.ceil(F.greatest(F.col("n") / TILE_MEMBERS, F.col("b.weight") / TILE_SHINGLES))
    met = members.join(buckets.select("b.band", "b.key", tiles.alias("tiles")), ["band", "key"])
    own = F.pmod(F.xxhash64("row_key"), "tiles")
    return (
        met.select("band", "key", "row_key", "copies", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("other"))
        .select("band", "key", "row_key", "copies", F.least("own", "other").alias("tile_a"), F.greatest("own", "other").alias("tile_b"), "own")
    )


def _similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which members have a Jaccard similarity of at least ``threshold``; a square matrix."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        shared = len(np.intersect1d(*sets, assume_unique=True)) * np.ones((2, 2))
    else:
        _, which, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        member = np.repeat(np.arange(len(sets)), sizes)[times[which] > 1]
        which = np.unique(which[times[which] > 1], return_inverse=True)[1]
        order = np.argsort(which, kind="stable")
        which, member = which[order], member[order]
        shared, step = np.zeros((len(sets), len(sets))), max(1, 8_000_000 // len(sets))
        for at in range(0, int(which[-1]) + 1 if len(which) else 0, step):
            part = slice(*np.searchsorted(which, [at, at + step]))
            holds = np.zeros((len(sets), step), dtype=np.float32)
            holds[member[part], which[part] - at] = 1
            shared += holds @ holds.T
    return shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-9


def _verified(candidates: DataFrame, docs: DataFrame, n: int, bands: int, rows: int, threshold: float) -> DataFrame:
    """row_key, its links in one pair of tiles, and the smallest key it is joined with there."""

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            units = list(zip(*(batch.column(i).to_pylist() for i in range(4))))
            rest = [batch.column(i).to_pylist() for i in range(4, 7)]
            at = 0
            for found, bounds, keys in _signed(batch.column(7), n, bands, rows):
                for i in range(len(keys)):
                    yield units[at], *(x[at] for x in rest), found[bounds[i] : bounds[i + 1]].copy(), keys[i]
                    at += 1

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for (band, _, tile_a, tile_b), group in groupby(members(batches), itemgetter(0)):
            # Equal rows share a key and a text; one of them is enough.
            group = list({x[1]: x for x in group}.values())
            ids, copies, own = (np.array([x[i] for x in group]) for i in (1, 2, 3))
            keys = np.array([x[5] for x in group])
            linked = np.triu(_similar([x[4] for x in group], threshold), 1)
            if tile_a != tile_b:
                linked &= own[:, None] != own[None, :]
            a, b = np.nonzero(linked)
            first = (keys[a] == keys[b]).argmax(axis=1) == band  # each pair counts in its first band only
            links = Links(ids, copies)
            links.add(a[first], b[first])
            out.append(links.summary())
            if len(out) >= 1000:
                yield batch_of(out)
                out = []
        if out:
            yield batch_of(out)

    def batch_of(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*out)], ["row_key", "links", "root"])

    unit = ["band", "key", "tile_a", "tile_b"]
    texts = candidates.join(docs.select(row_key().alias("row_key"), "text"), "row_key").select(*unit, "row_key", "copies", "own", "text")
    return texts.repartition(*unit).sortWithinPartitions(*unit).mapInArrow(compare, "row_key long, links long, root long")


def ngram_groups(docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.9995) -> DataFrame:
    """Link documents whose word ``n``-grams have a Jaccard similarity of ``threshold`` or more.

    Words are runs of letters and digits without regard to case. ``doc_id`` is
    an integer. Returns one row per row of ``docs``: doc_id, group_id (the
    smallest doc_id reachable over links), n_links (other documents linked
    directly), copy_of (the smallest doc_id with an equal set of n-grams), row_key
    and leader (the row_key of the row that stands for the group). Rows that share
    an id are linked each by their own text.

    A text with fewer than ``n`` words has one n-gram of them all. A null or
    empty text, or one without letters and digits, is linked with nothing. A
    document without an id counts as a copy of others but leads no group.
    ``recall`` holds for a pair just at the threshold; more similar pairs are
    found with a higher one.
    """
    bands, rows = choose_bands(threshold, recall)
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    signed = written(signatures(docs, n, bands, rows), "ngram-signatures")
    same_set = ["set_a", "set_b", "n_shingles"]
    classes = written(
        signed.where("n_shingles > 0").groupBy(*same_set).agg(
            F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "row_key"))).alias("first"), F.count("*").alias("copies"), F.first("bands").alias("bands")
        ).select(*same_set, "first.*", "copies", "bands"),
        "ngram-classes",
    )
    named = classes.where("doc_id is not null")
    found = written(_verified(_candidates(named), docs, n, bands, rows, threshold), "ngram-links")
    groups = connected_components(found.select("row_key"), found.select(F.col("row_key").alias("src"), F.col("root").alias("dst")), "row_key")
    links = found.groupBy("row_key").agg(F.sum("links").alias("links")).join(groups, "row_key")
    firsts = links.join(named.select("row_key", "doc_id"), "row_key").groupBy("component").agg(F.min(F.struct("doc_id", "row_key")).alias("first"))
    links = links.join(firsts, "component").select("row_key", "links", F.col("first.doc_id").alias("group_id"), F.col("first.row_key").alias("leader"))
    judged = classes.join(links, "row_key", "left").select(
        *same_set,
        F.coalesce("group_id", "doc_id").alias("group_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.col("doc_id").alias("copy_of"),
        F.coalesce("leader", "row_key").alias("leader"),
    )
    return signed.join(judged, same_set, "left").select(
        "doc_id",
        F.coalesce("group_id", "doc_id").alias("group_id"),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("copy_of", "doc_id").alias("copy_of"),
        "row_key",
        F.coalesce("leader", "row_key").alias("leader"),
    )


def one_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents that lead their group and those without an id, all columns kept, repeated rows once."""
    row = unused(docs, "row")
    others = groups.where("doc_id is not null and row_key <> leader").select(F.col("row_key").alias(row)).distinct()
    return docs.withColumn(row, row_key()).join(others, row, "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])
