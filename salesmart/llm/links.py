"""Links found inside one task: what each member is linked with, without listing pairs."""

from __future__ import annotations

import numpy as np


def merged(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``roots`` after joining the members ``a[k]`` and ``b[k]``; a root is its set's smallest member."""
    while True:
        x, y = roots[a], roots[b]
        apart = x != y
        if not apart.any():
            return roots
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (roots[roots] != roots).any():
            roots = roots[roots]


class Links:
    """Sums links and joins linked members of one group of documents or vectors.

    ``weights`` has how many equal rows each member stands for. A member's ids
    must be distinct; the summary has one row for each member with a link.
    """

    def __init__(self, ids: np.ndarray, weights: np.ndarray):
        self.order = np.argsort(ids, kind="stable")
        self.place = np.empty(len(ids), dtype=np.int64)
        self.place[self.order] = np.arange(len(ids))
        self.ids, self.weights = ids, weights
        self.counts = np.zeros(len(ids), dtype=np.int64)
        self.roots = np.arange(len(ids))

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        """Members ``a[k]`` and ``b[k]`` are linked; no pair may come twice."""
        n = len(self.ids)
        self.counts += np.bincount(a, self.weights[b], n).astype(np.int64) + np.bincount(b, self.weights[a], n).astype(np.int64)
        self.roots = merged(self.roots, self.place[a], self.place[b])

    def summary(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the linked members, their links, and the smallest id each is joined with."""
        linked = np.flatnonzero(self.counts)
        return self.ids[linked], self.counts[linked], self.ids[self.order[self.roots[self.place[linked]]]]
