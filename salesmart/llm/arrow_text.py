"""Word and line statistics of Arrow string columns, computed with numpy.

The functions look at the UTF-8 bytes of many texts at once, so a task spends
its time in array operations instead of a Python loop over words. Texts are
taken in slices of about ``SLICE_BYTES``; a longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_ALNUM = np.zeros(256, dtype=bool)
_ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[range(0x41, 0x5B)] = True
_PUNCTUATION = ~_ALNUM & ~_SPACE

_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a murmur finalizer)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


class _Powers:
    """Powers of a 64-bit base, kept and extended as longer texts come."""

    def __init__(self, base: int):
        self.base, self.known = base, np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.known) < n:
            step = np.uint64(pow(self.base, len(self.known), 1 << 64))
            self.known = np.concatenate([self.known, self.known * step])
        return self.known[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_BASE_INVERSE)


@dataclass
class Texts:
    """A slice of texts: their joined bytes, and where each begins and ends."""

    data: np.ndarray
    offsets: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and text numbers of the runs of flagged bytes; no run crosses texts."""
        edge = np.zeros(len(inside) + 1, dtype=bool)
        edge[self.offsets] = True
        before = np.concatenate([[False], inside])
        after = np.concatenate([inside, [False]])
        starts = np.flatnonzero(after & (~before | edge))
        ends = np.flatnonzero(before & (~after | edge))
        return starts, ends, np.searchsorted(self.offsets, starts, side="right") - 1

    def hasher(self):
        """A function that hashes spans of bytes; equal bytes get equal values."""
        n = len(self.data)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _UP.upto(n), out=sums[1:])
        down = _DOWN.upto(n + 1)

        def of(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            values = (sums[ends] - sums[starts]) * down[starts]
            return mixed(values + (ends - starts).astype(np.uint64) * np.uint64(_BASE))

        return of


def slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string column in slices; nulls count as empty texts."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + slice_bytes, side="right")) - 1)
        yield Texts(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], at)
        at = to


def word_windows(hashes: np.ndarray, texts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` consecutive words of one text, and the first word's number."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    last = len(hashes) - n + 1
    at = np.flatnonzero(texts[:last] == texts[n - 1 :])
    joined = np.zeros(len(at), dtype=np.uint64)
    for i in range(n):
        joined = joined * np.uint64(_BASE) + hashes[at + i]
    return mixed(joined), at


def _within(texts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for equal content of the same text."""
    return mixed(hashes + texts.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


STATISTICS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_distinct_words", "n_upper", "n_punctuation",
)


def _statistics(t: Texts) -> dict[str, np.ndarray]:
    n = len(t)
    count = lambda texts: np.bincount(texts, minlength=n)
    space, hashed = _SPACE[t.data], t.hasher()
    starts, ends, texts = t.spans(~space)
    words = hashed(starts, ends)

    windows, at = word_windows(words, texts, 3)
    _, which, times = np.unique(_within(texts[at], windows), return_inverse=True, return_counts=True)
    repeated = at[times[which] > 1]
    covered = np.zeros(len(words), dtype=bool)
    for i in range(3):
        covered[repeated + i] = True

    line_starts, line_ends, line_texts = t.spans(t.data != 0x0A)
    filled = np.concatenate([[0], np.cumsum(~space, dtype=np.int64)])
    with_word = filled[line_ends] > filled[line_starts]
    line_texts = line_texts[with_word]
    lines = _within(line_texts, hashed(line_starts[with_word], line_ends[with_word]))

    return {
        "n_words": count(texts),
        "word_chars": t.per_text(~space & ((t.data & 0xC0) != 0x80)),
        "n_symbols": t.per_text(_SYMBOL[t.data]),
        "n_dup_lines": count(line_texts) - count(line_texts[np.unique(lines, return_index=True)[1]]),
        "n_repeat_words": count(texts[covered]),
        "n_lines": count(line_texts),
        "n_distinct_words": count(texts[np.unique(_within(texts, words), return_index=True)[1]]),
        "n_upper": t.per_text(_UPPER[t.data]),
        "n_punctuation": t.per_text(_PUNCTUATION[t.data]),
    }


def statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in ``STATISTICS`` for every text of a string column.

    Words are runs of characters other than space and control white space;
    ``word_chars`` counts their code points. ``n_repeat_words`` counts the words
    in three-word windows that occur twice or more in the text, and
    ``n_dup_lines`` the lines with a word that equal an earlier line. Capitals
    and punctuation are the ASCII ones. A null is an empty text.
    """
    parts = [_statistics(t) for t in slices(column)]
    return {k: np.concatenate([p[k] for p in parts] or [np.zeros(0, dtype=np.int64)]).astype(np.int64) for k in STATISTICS}


def shingles(t: Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed runs of ``n`` words per text, ordered by text and hash, and each one's text.

    Words are runs of letters and digits, compared in lower case (the caller
    lower-cases). A text of fewer than ``n`` words has one shingle of them all.
    """
    starts, ends, texts = t.spans(_ALNUM[t.data])
    words = t.hasher()(starts, ends)
    windows, at = word_windows(words, texts, n)
    owners = texts[at]
    counts = np.bincount(texts, minlength=len(t))
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        firsts = np.searchsorted(texts, short)
        whole = np.zeros(len(short), dtype=np.uint64)
        for i in range(n - 1):
            more = counts[short] > i
            whole[more] = whole[more] * np.uint64(_BASE) + words[firsts[more] + i]
        windows, owners = np.concatenate([windows, mixed(whole)]), np.concatenate([owners, short])
    order = np.lexsort((windows, owners))
    windows, owners = windows[order], owners[order]
    fresh = np.ones(len(windows), dtype=bool)
    fresh[1:] = (windows[1:] != windows[:-1]) | (owners[1:] != owners[:-1])
    return windows[fresh], owners[fresh]
