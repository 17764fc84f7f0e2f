"""Embeddings as vectors of whole numbers, so that sums over them are exact in any order."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(embedding: str) -> Column:
    """Whether a vector is there and holds neither nulls nor infinite or undefined numbers."""
    sound = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    return F.coalesce(F.forall(embedding, sound), F.lit(False))


def whole_numbers(x: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) as doubles.

    Components are held within a bound (about 5.9 million for 64 components)
    below which products and squared distances of the vectors are whole numbers
    that a double holds exactly.
    """
    bound = np.floor(np.sqrt(2.0**51 / max(1, x.shape[1])))
    return np.clip(np.floor(x.astype(np.float64) * scale), -bound, bound)
