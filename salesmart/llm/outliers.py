"""Quality rules: fixed limits on words and repetition, and robust outliers.

Documents of one language and source share a style. Their text statistics are
summarised by a minimum-covariance-determinant (MCD) estimate, which the poor
documents among them can't distort, and documents at a large Mahalanobis
distance from it are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrow_text import statistics
from salesmart.sources.scratch import written

RULE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = ("word_length", "punctuation", "capitals", "symbols", "repeated_words", "repeated_lines", "vocabulary")
#: Differences below these are noise in short texts, not a matter of style.
RESOLUTION = np.array([0.1, 0.05, 0.05, 0.05, 0.1, 0.1, 0.03])
#: With so many rows, the robust estimate can leave out a quarter of them.
LEAST_GROUP = 2 * (len(MEASURES) + 1)


def style_vector(s: dict[str, np.ndarray]) -> np.ndarray:
    """One row of ``MEASURES`` per text; none of them follows the text's length."""
    words, chars = np.maximum(s["n_words"], 1), np.maximum(s["word_chars"], 1)
    return np.column_stack(
        [
            np.log1p(s["word_chars"] / words),
            np.sqrt(s["n_punctuation"] / chars),
            np.sqrt(s["n_upper"] / chars),
            np.sqrt(s["n_symbols"] / chars),
            np.sqrt(s["n_repeat_words"] / words),
            np.sqrt(s["n_dup_lines"] / np.maximum(s["n_lines"], 1)),
            np.log1p(s["n_distinct_words"]) / np.log1p(words),
        ]
    )


def chi_square_quantile(p_normal: float, d: int) -> float:
    """Chi-square quantile at the normal quantile ``p_normal`` (Wilson-Hilferty)."""
    return d * (1 - 2 / (9 * d) + p_normal * (2 / (9 * d)) ** 0.5) ** 3


def robust_estimate(x: np.ndarray, starts: int = 20, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance of the rows of ``x`` by MCD with one reweighting step.

    From each of several small random subsets, concentration steps repeat: fit
    the half of the rows nearest to the last fit. The fit of least determinant
    wins. It is scaled to the median distance, and the rows within the 97.5 %
    quantile give the final estimate.
    """
    n, d = x.shape
    floor = np.diag(RESOLUTION[:d] ** 2)
    half, rng = (n + d + 1) // 2, np.random.default_rng(seed)

    def fit(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return rows.mean(axis=0), np.cov(rows.T, bias=True) + floor

    def distances(mean: np.ndarray, cov: np.ndarray) -> np.ndarray:
        return (np.linalg.solve(np.linalg.cholesky(cov), (x - mean).T) ** 2).sum(axis=0)

    if n <= d + 1:
        return fit(x)
    best = None
    for _ in range(starts):
        mean, cov = fit(x[rng.choice(n, d + 1, replace=False)])
        last = np.inf
        while True:
            mean, cov = fit(x[np.argpartition(distances(mean, cov), half - 1)[:half]])
            det = np.linalg.slogdet(cov)[1]
            if det >= last - 1e-6:
                break
            last = det
        if best is None or det < best[0]:
            best = det, mean, cov
    _, mean, cov = best
    cov = cov * max(1.0, np.median(distances(mean, cov)) / chi_square_quantile(0.0, d))
    return fit(x[distances(mean, cov) <= chi_square_quantile(1.96, d)])


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source, the counts the rules use, and the array ``style``."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            s = statistics(batch.column(3))
            x = style_vector(s)
            style = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.ravel())
            names = ["doc_id", "lang", "source", *RULE_COUNTS, "style"]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *(pa.array(s[k]) for k in RULE_COUNTS), style], names)

    rows = docs.select("doc_id", "lang", "source", "text")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:3])
    return rows.mapInArrow(of, f"{kinds}, {', '.join(f'{k} long' for k in RULE_COUNTS)}, style array<double>")


def _with_groups(stats: DataFrame, least: int) -> DataFrame:
    """``stats`` with ``style_group`` and its number of rows within the fixed limits, ``group_rows``.

    A group is a language and source. Those of fewer than ``least`` such rows are
    taken together by language, and what is still too small in one last group.
    """
    own, lang = F.to_json(F.struct("lang", "source")), F.to_json(F.struct("lang"))
    counts = stats.groupBy(own.alias("own"), lang.alias("rest")).agg(F.count_if(~F.col("base_failed")).alias("n"))
    small = counts.where(F.col("n") < least).groupBy("rest").agg(F.sum("n").alias("rest_n"))
    named = (
        counts.join(small, "rest", "left")
        .withColumn("style_group", F.when(F.col("n") >= least, F.col("own")).when(F.col("rest_n") >= least, F.col("rest")).otherwise("rest"))
        .select("own", "style_group", "n")
    )
    sizes = named.groupBy("style_group").agg(F.sum("n").alias("group_rows"))
    return stats.withColumn("own", own).join(named.drop("n").join(sizes, "style_group"), "own").drop("own")


def style_estimates(stats: DataFrame, block_rows: int = 4000) -> DataFrame:
    """The mean and whitening matrix of every ``style_group``, as arrays.

    A group is dealt at random into blocks of about ``block_rows`` rows. Each
    block gets its own robust estimate, and the group's is their mean weighted
    by rows, so that a group with a third of all rows is shared by many tasks.
    """
    d = len(MEASURES)

    def of_block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id"], kind="stable")
        mean, cov = robust_estimate(np.vstack(rows["style"].to_numpy()))
        return pd.DataFrame([[rows["style_group"].iloc[0], len(rows), *mean, *cov.ravel()]])

    numbers = [f"v{i}" for i in range(d + d * d)]
    blocks = stats.select(
        "style_group", "doc_id", "style", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("group_rows") / block_rows)).alias("block")
    )
    fitted = blocks.groupBy("style_group", "block").applyInPandas(of_block, f"style_group string, n long, {', '.join(f'{v} double' for v in numbers)}")
    weighted = fitted.groupBy("style_group").agg(*((F.sum(F.col(v) * F.col("n")) / F.sum("n")).alias(v) for v in numbers))

    @F.pandas_udf("array<double>")
    def whitening(cov: pd.Series) -> pd.Series:
        return cov.map(lambda c: np.linalg.inv(np.linalg.cholesky(np.reshape(c, (d, d)))).ravel())

    return weighted.select(
        "style_group", F.array(*numbers[:d]).alias("mean"), whitening(F.array(*numbers[d:])).alias("whiten")
    )


def judge_quality(docs: DataFrame, cutoff: float = 6.0, least_group: int = LEAST_GROUP) -> DataFrame:
    """Judge every document by the fixed limits and by its distance from its group.

    Returns doc_id, the counts, base_failed (fewer than 50 words, or over half
    of the words in repeated three-word windows), distance, and kept. Distances
    are in standard deviations of a normal variable that is as unlikely;
    ``cutoff`` is the largest that is kept. Null and empty texts have no words,
    so they fail; a null language or source is a group like any other. Rows
    with equal ids are judged each by their own text.
    """
    d = len(MEASURES)
    stats = written(document_statistics(docs), "style-statistics")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    grouped = _with_groups(stats.withColumn("base_failed", failed), least_group)
    estimates = style_estimates(grouped.where(~F.col("base_failed")))

    @F.pandas_udf("double")
    def distance(style: pd.Series, mean: pd.Series, whiten: pd.Series) -> pd.Series:
        out = np.full(len(style), np.nan)
        known = mean.notna().to_numpy()
        if known.any():
            x = np.vstack(style[known].to_numpy()) - np.vstack(mean[known].to_numpy())
            w = np.vstack(whiten[known].to_numpy()).reshape(-1, d, d)
            out[known] = (np.einsum("nij,nj->ni", w, x) ** 2).sum(axis=1)
        # The inverse of the Wilson-Hilferty approximation.
        return pd.Series((np.cbrt(out / d) - 1 + 2 / (9 * d)) / (2 / (9 * d)) ** 0.5)

    judged = grouped.join(estimates, "style_group", "left").withColumn("distance", distance("style", "mean", "whiten"))
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= cutoff, F.lit(True))
    return judged.select("doc_id", *RULE_COUNTS, "base_failed", "distance", kept.alias("kept"))
