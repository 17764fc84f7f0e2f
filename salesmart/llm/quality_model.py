"""Quality score of a text: a regularised quadratic discriminant.

Each class of labelled documents (good, poor) is a Gaussian over transformed
text statistics. Its covariance is shrunk towards a scaled diagonal, so that a
small or degenerate class still has a proper density. A document's score is the
posterior probability of the good class, from the difference of the two
log-densities; the distances use inverse Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrow_text import statistics
from salesmart.sources.scratch import written

FEATURES = (
    "length", "word_length", "punctuation", "capitals", "symbols",
    "repeated_words", "repeated_lines", "vocabulary", "line_length",
)


def transformed(s: dict[str, np.ndarray]) -> np.ndarray:
    """One row of ``FEATURES`` per text: logarithms of sizes, square roots of shares."""
    words, chars = np.maximum(s["n_words"], 1), np.maximum(s["word_chars"], 1)
    return np.column_stack(
        [
            np.log1p(s["n_words"]),
            np.log1p(s["word_chars"] / words),
            np.sqrt(s["n_punctuation"] / chars),
            np.sqrt(s["n_upper"] / chars),
            np.sqrt(s["n_symbols"] / chars),
            np.sqrt(s["n_repeat_words"] / words),
            np.sqrt(s["n_dup_lines"] / np.maximum(s["n_lines"], 1)),
            np.log1p(s["n_distinct_words"]) / np.log1p(words),
            np.log1p(words / np.maximum(s["n_lines"], 1)),
        ]
    )


def document_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the array ``features`` for every document; a null text is an empty one."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = transformed(statistics(batch.column(1)))
            offsets = np.arange(len(x) + 1, dtype=np.int32) * len(FEATURES)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(offsets, x.ravel())], [id_col, "features"]
            )

    ids = docs.select(id_col, text_col)
    return ids.mapInArrow(of, f"`{id_col}` {ids.schema[id_col].dataType.simpleString()}, features array<double>")


@dataclass
class Gaussian:
    """A class: its log prior, mean, inverse Cholesky factor and log determinant."""

    log_prior: float
    mean: np.ndarray
    whiten: np.ndarray
    log_det: float

    def log_density(self, x: np.ndarray) -> np.ndarray:
        return self.log_prior - 0.5 * (self.log_det + (((x - self.mean) @ self.whiten.T) ** 2).sum(axis=1))


@dataclass
class QualityModel:
    """The fitted classes; ``prior`` is the score of all texts if a class has no rows."""

    good: Gaussian | None
    poor: Gaussian | None
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        if self.good is None or self.poor is None:
            return np.full(len(x), self.prior)
        margin = self.good.log_density(x) - self.poor.log_density(x)
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def fit_quality(labelled: DataFrame, label: Column, shrinkage: float = 0.05) -> QualityModel:
    """Fit both classes from one aggregate of sums over all rows of ``labelled``.

    ``label`` is 1 for good and 0 for poor rows; others are left out. Only the
    sums, a few dozen numbers per class, reach the driver.
    """
    d = len(FEATURES)
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    x = F.col("features")
    sums = [F.sum(x[i]) for i in range(d)] + [F.sum(x[i] * x[j]) for i, j in pairs]
    rows = labelled.select(label.alias("label"), "features").where("label in (0, 1)").groupBy("label").agg(F.count("*"), *sums).collect()
    total = sum(r[1] for r in rows)
    classes: dict[int, Gaussian] = {}
    for r in rows:
        n, mean = r[1], np.array(r[2 : 2 + d]) / r[1]
        cov = np.zeros((d, d))
        for (i, j), s in zip(pairs, r[2 + d :]):
            cov[i, j] = cov[j, i] = s / n - mean[i] * mean[j]
        spread = np.maximum(np.diag(cov), 1e-4)
        cov = (1 - shrinkage) * cov + shrinkage * np.diag(spread) + 1e-4 * np.eye(d)
        factor = np.linalg.cholesky(cov)
        classes[r[0]] = Gaussian(np.log(n / total), mean, np.linalg.inv(factor), 2 * np.log(np.diag(factor)).sum())
    prior = sum(r[1] for r in rows if r[0] == 1) / total if total else 0.5
    return QualityModel(classes.get(1), classes.get(0), prior)


def score_quality(features: DataFrame, model: QualityModel) -> DataFrame:
    """``features`` with the column ``score``, from 0 (poor) to 1 (good)."""

    @F.pandas_udf("double")
    def score(x):
        import pandas as pd

        return pd.Series(model.score(np.vstack(x.to_numpy())) if len(x) else np.zeros(0))

    return features.withColumn("score", score("features"))


def document_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, threshold: float = 0.3) -> DataFrame:
    """Score every document, learning from the labelled ones outside the held-out fold.

    A document is held out if the CRC-32 of its id is divisible by ``folds``.
    Returns doc_id, held_out, score, predicted. Empty and null texts are scored
    as texts without words; a document without an id is scored but never learnt
    from. An empty table of labels gives every document the score 0.5.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False))
    features = written(document_features(docs), "quality-features").withColumn("held_out", held_out)
    known = labels.select("doc_id", "quality")
    model = fit_quality(features.where(~F.col("held_out")).join(known, "doc_id"), F.col("quality"))
    return score_quality(features, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
