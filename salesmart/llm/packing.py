"""Batches of sequences of similar length, with as little padding as possible.

Every sequence is padded to the upper length of its bucket. The buckets come
from the histogram of all lengths: dynamic programming finds the boundaries
with the least padding in total. Inside a bucket, sequences form batches of a
fixed number of tokens, padding included.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.arrow_text import _SPACE, Texts, slices
from salesmart.llm.names import unused
from salesmart.sources.scratch import written

BATCHES_PER_BLOCK = 256
LONGEST_UNIT, MOST_KNOWN = 1024, 400_000
#: How the tokenizer divides a text before it looks for pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` upper lengths that minimise the padding of ``counts[i]`` sequences of ``lengths[i]``.

    ``lengths`` ascend. The time grows with their number squared, the memory with their number.
    """
    n = len(lengths)
    if not n:
        return []
    before = np.concatenate([[0], np.cumsum(counts, dtype=np.float64)])
    best = lengths * before[1:]
    froms = [np.zeros(n, dtype=np.int64)]
    for _ in range(min(buckets, n) - 1):
        last, best, at = best, np.empty(n), np.zeros(n, dtype=np.int64)
        for j in range(n):
            padded = np.concatenate([[0], last[:j]]) + lengths[j] * (before[j + 1] - before[: j + 1])
            at[j] = padded.argmin()
            best[j] = padded[at[j]]
        froms.append(at)
    found, j = [], n
    for at in reversed(froms):
        if j > 0:
            found.append(int(lengths[j - 1]))
            j = int(at[j - 1])
    return found[::-1]


def read_ranks(path: str | None = None) -> bytes:
    """The pieces of a byte-level tokenizer with their ranks, by default ``byte_bpe_50k.tiktoken`` in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def _tokenizer(ranks: bytes):
    """The tokenizer and the bytes of each of its tokens."""
    import tiktoken

    pieces = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
    sizes = np.zeros(max(pieces.values()) + 1, dtype=np.int64)
    sizes[list(pieces.values())] = [len(piece) for piece in pieces]
    return tiktoken.Encoding("pieces", pat_str=SPLIT_PATTERN, mergeable_ranks=pieces, special_tokens={}), sizes


class TokenCounts:
    """Tokens of units of text. Units repeat, so each distinct one is encoded once and its count is kept for a while."""

    def __init__(self, ranks: bytes):
        tokenizer, self.sizes = _tokenizer(ranks)
        self.encode, self.known = tokenizer.encode_ordinary, {}

    def of(self, t: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes, first, which = np.unique(t.hasher()(starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > MOST_KNOWN:
            self.known.clear()
        found = [self.known.get(h, -1) for h in hashes.tolist()]
        counts = np.array(found, dtype=np.int64)
        new = np.flatnonzero(counts < 0)
        if len(new):
            data = t.data.tobytes()
            counts[new] = self._encoded([data[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            self.known.update(zip(hashes[new].tolist(), counts[new].tolist()))
        return counts[which]

    def _encoded(self, parts: list[bytes]) -> np.ndarray:
        """Tokens of each part. No token goes on from a word into the space after it, so words with a space before them are encoded in one go."""
        texts = [p.decode() for p in parts]
        joined = np.array([p[0] in b" \t\n\v\f\r" and not text[-1].isspace() for p, text in zip(parts, texts)], dtype=bool)
        counts = np.array([0 if j else len(self.encode(text)) for j, text in zip(joined, texts)], dtype=np.int64)
        if joined.any():
            tokens = self.encode("".join(text for j, text in zip(joined, texts) if j))
            ends = np.cumsum([len(p) for j, p in zip(joined, parts) if j])
            counts[joined] = np.diff(np.searchsorted(np.cumsum(self.sizes[tokens]), ends, side="right"), prepend=0)
        return counts


def units(t: Texts, longest: int) -> np.ndarray:
    """Places that divide texts into words with the space before them; words over ``longest`` bytes are divided between characters."""
    ends = t.spans(~_SPACE[t.data])[1]
    marks = np.unique(np.concatenate([ends, t.offsets]))
    step = longest - 3
    more = [np.arange(marks[i] + step, marks[i + 1], step) for i in np.flatnonzero(np.diff(marks) > longest)]
    if more:
        inner = np.concatenate(more)
        for _ in range(3):
            inner -= (t.data[inner] & 0xC0) == 0x80
        marks = np.unique(np.concatenate([marks, inner]))
    return marks


def sequences(docs: DataFrame, context: int, keep_text: bool = True, ranks: bytes | None = None) -> DataFrame:
    """Documents cut into sequences of at most ``context`` tokens (4 at least).

    Adds piece (from 0) and n_tokens; columns of these names are replaced.
    ``text`` becomes the sequence's own text; a document's pieces joined in order
    give its whole text. A null or empty text is one sequence without tokens.
    Without ``keep_text``, ``text`` goes.

    Sequences end between words. A word of more than ``LONGEST_UNIT`` bytes, such
    as a paragraph of a language without spaces, can be cut between characters.
    """
    others = [c for c in docs.columns if c not in ("text", "piece", "n_tokens")]
    ranks = ranks or read_ranks()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = TokenCounts(ranks)
        for batch in batches:
            for t in slices(batch.column(len(others))):
                # A unit has no more tokens than bytes, so each fits into a sequence.
                marks = units(t, min(context, LONGEST_UNIT))
                before = np.concatenate([[0], np.cumsum(counts.of(t, marks[:-1], marks[1:]))])
                first = np.searchsorted(marks, t.offsets)
                begins, rows = [first[:-1]], [np.arange(len(t))]
                for i in np.flatnonzero(before[first[1:]] - before[first[:-1]] > context):
                    at, later = first[i], []
                    while before[first[i + 1]] - before[at] > context:
                        at = np.searchsorted(before, before[at] + context, side="right") - 1
                        later.append(at)
                    begins.append(np.array(later))
                    rows.append(np.full(len(later), i))
                row, begin = np.concatenate(rows), np.concatenate(begins)
                order = np.lexsort((begin, row))
                row, begin = row[order], begin[order]
                end = np.append(begin[1:], first[-1])
                piece = np.arange(len(row)) - np.searchsorted(row, row)
                columns = [batch.column(i).take(pa.array(row + t.first)) for i in range(len(others))]
                names = [*others, "piece", "n_tokens"]
                columns += [pa.array(piece), pa.array(before[end] - before[begin])]
                if keep_text:
                    bounds = pa.py_buffer(np.append(marks[begin], len(t.data)).astype(np.int64))
                    texts_of = pa.Array.from_buffers(pa.large_string(), len(row), [None, bounds, pa.py_buffer(t.data)])
                    columns.append(texts_of.cast(pa.string()))
                    names.append("text")
                yield pa.RecordBatch.from_arrays(columns, names)

    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others]
    return docs.select(*others, "text").mapInArrow(cut, ", ".join([*kinds, "piece long", "n_tokens long", *["text string"] * keep_text]))


def with_order(docs: DataFrame, name: str) -> DataFrame:
    """``docs``, read from files, with column ``name``: the share of rows before each one, in the order they were written.

    Spark may read files in any order, so rows are counted by file. Other frames are written first.
    """
    try:
        placed = docs.select("*", F.col("_metadata.file_name").alias(name), F.col("_metadata.row_index").alias(f"{name}_row"))
    except AnalysisException:
        return with_order(written(docs, "ordered-rows"), name)
    files = placed.groupBy(name).count()
    before = F.sum("count").over(Window.orderBy(name)) - F.col("count")
    starts = written(files.select(name, before.alias(f"{name}_start"), F.sum("count").over(Window.partitionBy()).alias(f"{name}_all")), "file-starts")
    share = (F.col(f"{name}_start") + F.col(f"{name}_row")) / F.col(f"{name}_all")
    return placed.join(starts, name).withColumn(name, share).select(*docs.columns, name)


def length_batches(rows: DataFrame, budget: int = 65_536, buckets: int = 16, position: str | None = None) -> DataFrame:
    """``rows`` with ``bucket_tokens``, the length each is padded to, and its ``batch``; columns of these names are replaced.

    ``rows`` has n_tokens, at most a context's length, so the histogram that
    reaches the driver is bounded. A batch has at most ``budget`` tokens with
    padding, or one sequence. The sequences of a bucket are dealt into blocks of
    some hundred batches that are numbered apart; only a block's last batch may
    stay part empty. Blocks are ranges of column ``position`` (from 0 to 1), so
    batches follow the training order, or random without it. Sequences without
    tokens are in a bucket of length 0 whose batches hold ``budget`` of them. No
    row is left out.
    """
    counted = rows.groupBy("n_tokens").count().orderBy("n_tokens").collect()
    counts = {r["n_tokens"]: r["count"] for r in counted}
    filled = [k for k in counts if k]
    tops = [0] * (0 in counts) + best_boundaries(np.array(filled), np.array([counts[k] for k in filled]), buckets)
    if not tops:
        return rows.withColumns({"bucket_tokens": F.lit(0).cast("long"), "batch": F.lit("")})
    per_batch = {top: max(1, budget // max(top, 1)) for top in tops}
    totals = {top: sum(n for k, n in counts.items() if low < k <= top) for low, top in zip([-1, *tops], tops)}
    known = lambda d: F.create_map(*(F.lit(x).cast("long") for kv in d.items() for x in kv))
    bucket = F.coalesce(*(F.when(F.col("n_tokens") <= top, F.lit(top)) for top in tops)).cast("long")
    blocks = known({top: -(-totals[top] // (per_batch[top] * BATCHES_PER_BLOCK)) for top in tops})[F.col("bucket_tokens")]
    order, block = unused(rows, "_order"), unused(rows, "_block")
    random = F.xxhash64(*(c for c in ("doc_id", "piece") if c in rows.columns))
    dealt = rows.withColumn("bucket_tokens", bucket).withColumn(order, F.struct(position, random) if position else random)
    dealt = dealt.withColumn(block, F.floor(F.col(position) * blocks) if position else F.pmod(F.xxhash64(order), blocks))
    number = F.row_number().over(Window.partitionBy("bucket_tokens", block).orderBy(order)) - 1
    batch = F.concat_ws("-", "bucket_tokens", block, F.floor(number / known(per_batch)[F.col("bucket_tokens")]))
    return dealt.withColumn("batch", batch).drop(order, block)
