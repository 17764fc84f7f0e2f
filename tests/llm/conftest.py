"""Small documents with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ka", "mo", "ri", "su", "te", "lo", "ni", "pa") for b in ("n", "ra", "sel", "t", "mi", "dor", "ke", "vu")]


def prose(seed: int, n: int) -> str:
    """``n`` random words in sentences."""
    rng = random.Random(seed)
    out = [rng.choice(WORDS) for _ in range(n)]
    return " ".join(w.capitalize() + "." if i % 9 == 8 else w for i, w in enumerate(out))


ODD_ROWS = [
    (1000, None, "en", "a"),
    (1001, "", None, None),
    (1002, " \n\t ", "en", ""),
    (1003, "word", "en", "a"),
    (None, prose(5, 80), "en", "a"),
    (1004, "x" * 3000, "de", "b"),
    (1005, prose(6, 6000), "en", "a"),
    (1006, prose(7, 90), None, None),
    (1006, prose(7, 90), None, None),
    (1007, "日本語 текст é\u00a0ñ " * 20, "ja", "b"),
]


@pytest.fixture(scope="session")
def docs(spark):
    """Prose of three sources, near and exact copies, and the odd rows; with columns whose names operators use."""
    rows = [(i, prose(i, 60 + i), "en", "abc"[i % 3]) for i in range(60)]
    rows += [(100 + i, prose(i, 60 + i).replace(" mon ", " changed ", 1).upper(), "en", "a") for i in range(40, 50)]
    rows += [(200 + i, prose(7, 67), "en", "b") for i in range(20)]
    data = [(d, t, lang, source, len(t or "")) for d, t, lang, source in rows + ODD_ROWS]
    frame = spark.createDataFrame(data, "doc_id long, text string, lang string, source string, n_chars long")
    from pyspark.sql import functions as F

    extra = ("score", "size", "position", "bytes", "batch", "features", "kept", "links", "bits", "piece")
    return frame.withColumns({c: F.lit("other") for c in extra})


@pytest.fixture(scope="session")
def texts(docs):
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
