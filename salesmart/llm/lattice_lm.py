"""Probability of a text under a unigram model of subwords.

A word can be cut into pieces of a vocabulary in many ways. The model sums the
probability of all of them by a forward recursion over the word, so it doesn't
depend on one tokenisation. The pieces and their order of frequency come from
the file of a public tokenizer. Their probabilities begin with that order and
are fitted to the expected use of each piece in the training documents.

Words repeat, so the corpus is reduced to its distinct words first. Each gets
its count and its probability once, and these go back to the blocks of documents
that hold the word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrow_text import _SPACE, slices
from salesmart.sources.scratch import written

BLOCK_BYTES = 48 << 20
#: Longer words are summed stretch by stretch, so that memory doesn't grow with the pieces in them.
STRETCH_BYTES = 1 << 16
CHUNK_WORDS, CHUNK_BYTES = 20_000, 1 << 20
_MARK = "▁".encode()
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def read_vocabulary(path: str | None = None) -> list[tuple[bytes, float]]:
    """Pieces and first log probabilities from a SentencePiece model file.

    The default is ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR. Its
    scores are minus the rank of a piece by frequency, from which Zipf's law
    gives a probability. Each single byte is a piece, too, so that every word
    can be cut. Pieces with capitals or only of spaces can't occur and are left out.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    size = model.get_piece_size()
    ranks = {bytes([b]): float(size) for b in range(256)}
    for i in range(size):
        piece = model.id_to_piece(i).encode()
        usable = not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or any(0x41 <= b <= 0x5A for b in piece))
        if usable and _MARK not in piece[1:]:
            ranks[piece] = max(1.0, -model.get_score(i))
    total = sum(1 / r for r in ranks.values())
    return [(piece, float(np.log(1 / r / total))) for piece, r in ranks.items()]


@dataclass
class Cuts:
    """All pieces inside a list of words: each runs from one place to another, by word and byte."""

    froms: np.ndarray
    tos: np.ndarray
    pieces: np.ndarray
    levels: np.ndarray
    last: np.ndarray
    first: np.ndarray


class Lattice:
    """Sums over all ways to cut words into pieces."""

    def __init__(self, pieces: list[bytes], log_p: np.ndarray):
        self.log_p, self.longest = log_p, max(map(len, pieces))
        codes, self.code = {}, np.full(256, -1, dtype=np.int32)
        for b in sorted({b for p in pieces for b in p}):
            codes[b] = self.code[b] = len(codes)
        children: dict[tuple[int, int], int] = {}
        ends, n = {}, 1
        for i, piece in enumerate(pieces):
            node = 0
            for b in piece:
                nxt = children.get((node, codes[b]))
                if nxt is None:
                    nxt = children[node, codes[b]] = n
                    n += 1
                node = nxt
            ends[node] = i
        self.next = np.zeros((n, len(codes)), dtype=np.int32)
        at = np.array(list(children), dtype=np.int64)
        self.next[at[:, 0], at[:, 1]] = list(children.values())
        self.piece = np.full(n, -1, dtype=np.int32)
        self.piece[list(ends)] = list(ends.values())

    def cuts(self, words: list[bytes], starts: int | None = None) -> Cuts:
        """``words`` begin with the mark of a word start. Only pieces that begin in the first ``starts`` bytes are found."""
        sizes = np.array([len(w) for w in words])
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        first = np.cumsum(sizes + 1) - sizes - 1  # a word of n bytes has n + 1 places
        word = np.repeat(np.arange(len(words)), sizes)
        byte = np.arange(len(data))
        place, end = byte + word, np.repeat(np.cumsum(sizes), sizes)
        byte, place, end = byte[:starts], place[:starts], end[:starts]
        node, start, found = np.zeros(len(byte), dtype=np.int32), place, []
        while len(byte):
            node = self.next[node, self.code[data[byte]]]
            byte, place = byte + 1, place + 1
            hit = self.piece[node] >= 0
            found.append((start[hit], place[hit], self.piece[node[hit]]))
            on = (node > 0) & (byte < end)
            node, byte, place, start, end = node[on], byte[on], place[on], start[on], end[on]
        froms, tos, pieces = (np.concatenate(x) for x in zip(*found))
        level = tos - np.repeat(first, sizes + 1)[tos]
        order = np.lexsort((tos, level))
        froms, tos, pieces, level = froms[order], tos[order], pieces[order], level[order]
        return Cuts(froms, tos, pieces, np.searchsorted(level, np.arange(1, sizes.max() + 2)), first + sizes, first)

    def _forward(self, c: Cuts, reached: np.ndarray) -> None:
        """Add to each place of ``reached`` the log probability of all ways that lead to it."""
        for k in range(len(c.levels) - 1):
            part = slice(c.levels[k], c.levels[k + 1])
            ways, to = reached[c.froms[part]] + self.log_p[c.pieces[part]], c.tos[part]
            if len(to):
                new = np.flatnonzero(np.diff(to, prepend=-1))
                top = np.maximum.reduceat(ways, new)
                summed = np.add.reduceat(np.exp(ways - np.repeat(top, np.diff(new, append=len(to)))), new)
                reached[to[new]] = np.logaddexp(reached[to[new]], top + np.log(summed))

    def _backward(self, c: Cuts, forward: np.ndarray, use: np.ndarray, expected: np.ndarray) -> None:
        """Deal the use of each place to the pieces that end there, and on to where they begin."""
        for k in reversed(range(len(c.levels) - 1)):
            part = slice(c.levels[k], c.levels[k + 1])
            froms, tos, pieces = c.froms[part], c.tos[part], c.pieces[part]
            share = use[tos] * np.exp(forward[froms] + self.log_p[pieces] - forward[tos])
            expected += np.bincount(pieces, share, len(expected))
            np.add.at(use, froms, share)

    def _stretches(self, word: bytes, step: int = 1) -> Iterator[tuple[slice, Cuts]]:
        """The places of a long word in stretches, each with the pieces that begin there; backwards for a ``step`` of -1."""
        for at in range(0, len(word), STRETCH_BYTES)[::step]:
            part = word[at : at + STRETCH_BYTES + self.longest]
            yield slice(at, at + len(part) + 1), self.cuts([part], STRETCH_BYTES)

    def _reached(self, word: bytes) -> np.ndarray:
        """Forward values of a long word. Those past a stretch carry on what pieces of earlier ones have added."""
        reached = np.full(len(word) + 1, -np.inf)
        reached[0] = 0
        for places, c in self._stretches(word):
            self._forward(c, reached[places])
        return reached

    def _of_short(self, words: list[bytes]) -> tuple[Cuts, np.ndarray]:
        c = self.cuts(words)
        reached = np.full(c.last[-1] + 1, -np.inf)
        reached[c.first] = 0
        self._forward(c, reached)
        return c, reached

    def log_probability(self, words: list[bytes]) -> np.ndarray:
        out, long = np.zeros(len(words)), np.array([len(w) > STRETCH_BYTES for w in words], dtype=bool)
        if not long.all():
            c, reached = self._of_short([w for w, is_long in zip(words, long) if not is_long])
            out[~long] = reached[c.last]
        for i in np.flatnonzero(long):
            out[i] = self._reached(words[i])[-1]
        return out

    def expected_pieces(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """How often each piece is used in ``counts[i]`` of each word, over all ways to cut it."""
        expected, long = np.zeros(len(self.log_p)), np.array([len(w) > STRETCH_BYTES for w in words], dtype=bool)
        if not long.all():
            c, forward = self._of_short([w for w, is_long in zip(words, long) if not is_long])
            use = np.zeros(len(forward))
            use[c.last] = counts[~long]
            self._backward(c, forward, use, expected)
        for i in np.flatnonzero(long):
            forward, use = self._reached(words[i]), np.zeros(len(words[i]) + 1)
            use[-1] = counts[i]
            for places, c in self._stretches(words[i], -1):
                self._backward(c, forward[places], use[places], expected)
        return expected


def _in_chunks(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Words with their start mark, some thousand at a time but few long ones, and the first one's row."""
    ends = np.cumsum(np.append(0, pc.binary_length(column).to_numpy(zero_copy_only=False)))
    at = 0
    while at < len(column):
        to = max(at + 1, min(at + CHUNK_WORDS, int(np.searchsorted(ends, ends[at] + CHUNK_BYTES, side="right")) - 1))
        yield at, [_MARK + w for w in column.slice(at, to - at).to_pylist()]
        at = to


def read_blocks(docs: DataFrame) -> DataFrame:
    """Documents and distinct words by block of text, in one table.

    A row with ``doc_id`` and ``at`` is a document: ``at`` lists its words as
    numbers within the block. A row with ``word`` is a word of the block:
    ``number`` is its number and ``n`` its count in training documents.
    """
    schema = docs.select("doc_id", "held_out", "text").schema
    kind = schema["doc_id"].dataType.simpleString()
    out_schema = f"block long, is_word boolean, doc_id {kind}, held_out boolean, at array<int>, number int, word binary, n long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 24
        for batch in batches:
            held_out = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            group, group_bytes = [], 0
            for t in slices(batch.column(2)):
                group.append(t)
                group_bytes += len(t.data)
                if group_bytes >= BLOCK_BYTES or t.first + len(t) == len(batch):
                    yield from of_block(block, batch, held_out, group)
                    group, group_bytes, block = [], 0, block + 1

    def of_block(block: int, batch: pa.RecordBatch, held_out: np.ndarray, group: list) -> Iterator[pa.RecordBatch]:
        hashes, where, counts = [], [], []
        for k, t in enumerate(group):
            t.data = _LOWER[t.data]
            starts, ends, texts = t.spans(~_SPACE[t.data])
            hashes.append(t.hasher()(starts, ends))
            where.append((starts, ends, np.full(len(starts), k)))
            counts.append(np.bincount(texts, minlength=len(t)))
        words, first, at = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        n_words, rows = np.concatenate(counts), slice(group[0].first, group[-1].first + len(group[-1]))
        training = np.repeat(~held_out[rows], n_words)
        n = np.bincount(at[training], minlength=len(words))
        starts, ends, part = (np.concatenate(x)[first] for x in zip(*where))
        found = [group[k].data[s:e].tobytes() for s, e, k in zip(starts.tolist(), ends.tolist(), part.tolist())]
        lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(n_words)]).astype(np.int32), at.astype(np.int32))
        yield row_batch(len(n_words), block, False, doc_id=batch.column(0)[rows], held_out=batch.column(1)[rows], at=lists)
        yield row_batch(len(words), block, True, number=pa.array(np.arange(len(words), dtype=np.int32)), word=pa.array(found, pa.binary()), n=pa.array(n))

    def row_batch(size: int, block: int, is_word: bool, **columns: pa.Array) -> pa.RecordBatch:
        kinds = {"doc_id": id_type[0], "held_out": pa.bool_(), "at": pa.list_(pa.int32()), "number": pa.int32(), "word": pa.binary(), "n": pa.int64()}
        rest = [columns.get(k, pa.nulls(size, kind)) for k, kind in kinds.items()]
        return pa.RecordBatch.from_arrays([pa.array(np.full(size, block)), pa.array(np.full(size, is_word)), *rest], ["block", "is_word", *kinds])

    from pyspark.sql.pandas.types import to_arrow_type

    id_type = [to_arrow_type(schema["doc_id"].dataType)]
    return docs.select("doc_id", "held_out", "text").mapInArrow(read, out_schema)


def fit_pieces(words: DataFrame, vocabulary: list[tuple[bytes, float]], rounds: int = 2, prior: float = 1000.0) -> np.ndarray:
    """Log probabilities of the pieces, fitted to ``words`` (word, c) by expectation maximisation.

    ``prior`` words' worth of the vocabulary's own probabilities are added to
    the expected uses. A number per piece reaches the driver.
    """
    pieces, log_p = [p for p, _ in vocabulary], np.array([s for _, s in vocabulary])
    first = np.exp(log_p)
    for _ in range(rounds):

        def expected(batches: Iterator[pa.RecordBatch], log_p: np.ndarray = log_p) -> Iterator[pa.RecordBatch]:
            lattice, total = Lattice(pieces, log_p), np.zeros(len(pieces))
            for batch in batches:
                counts = batch.column(1).to_numpy()
                for at, chunk in _in_chunks(batch.column(0)):
                    total += lattice.expected_pieces(chunk, counts[at : at + len(chunk)])
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "uses"])

        uses = prior * first
        for r in words.where("c > 0").select("word", "c").mapInArrow(expected, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).toLocalIterator():
            uses[r.piece] += r.uses
        log_p = np.log(uses / uses.sum())
    return log_p


def score_texts(docs: DataFrame, vocabulary: list[tuple[bytes, float]] | None = None, folds: int = 10) -> DataFrame:
    """Score the whole text of every document (doc_id, text) by two models of the training documents.

    A document is held out of training if the CRC-32 of its id is divisible by
    ``folds``. Tokens are words, with A-Z in lower case, and one end per text.
    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 by smoothed word counts) and score (log10 of
    the probability that the pieces of the text's words, in all ways to cut
    them, and its end are drawn).

    A null or empty text has only its end. A document without an id is training
    text. Words of any length are scored whole.
    """
    vocabulary = vocabulary or read_vocabulary()
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False))
    blocks = written(read_blocks(docs.select("doc_id", "text").withColumn("held_out", held_out)), "lm-blocks")
    used, texts = blocks.where("is_word").select(F.col("block").alias("in_block"), "number", "word", "n"), blocks.where("not is_word")
    words = written(used.groupBy("word").agg(F.sum("n").alias("c")), "lm-words")
    ends = texts.where("not held_out").count()
    total, distinct = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()
    total, distinct = total + ends, distinct + (ends > 0)
    pieces, log_p = [p for p, _ in vocabulary], fit_pieces(words, vocabulary)
    # A text's end is drawn like a word; each word start has its share of the rest.
    log_end, log_word = np.log((ends + 0.5) / (total + 1)), np.log((total - ends + 0.5) / (total + 1))

    def probability(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(pieces, log_p)
        for batch in batches:
            out = np.zeros(len(batch))
            for at, chunk in _in_chunks(batch.column(0)):
                out[at : at + len(chunk)] = lattice.log_probability(chunk)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array((out + log_word) / np.log(10))], ["word", "c", "log_p"])

    known = words.select("word", "c").mapInArrow(probability, "word binary, c long, log_p double")
    answers = used.join(known, "word").select("in_block", "number", "c", "log_p")

    def score(texts: pa.Table, words: pa.Table) -> pa.Table:
        number = words["number"].to_numpy()
        c, log_word_p = np.zeros(len(number), dtype=np.int64), np.zeros(len(number))
        c[number], log_word_p[number] = words["c"].to_numpy(), words["log_p"].to_numpy()
        base = np.log10((np.append(c, ends) + 0.1) / (total + 0.1 * (distinct + 1)))
        lists = texts["at"].combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        at, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
        owner = np.repeat(np.arange(len(sizes)), sizes)
        summed = lambda values: np.bincount(owner, values[at], len(sizes)) if len(at) else np.zeros(len(sizes))
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "held_out": texts["held_out"],
                "n_tokens": sizes.astype(np.int64) + 1,
                "n_known": summed(c > 0).astype(np.int64) + int(ends > 0),
                "train_tokens": np.full(len(sizes), total, dtype=np.int64),
                "base_score": summed(base[:-1]) + base[-1],
                "score": summed(log_word_p) + log_end / np.log(10),
            }
        )

    kind = blocks.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    texts = texts.select("block", "doc_id", "held_out", "at")
    return texts.groupBy("block").cogroup(answers.groupBy("in_block")).applyInArrow(score, schema)
