"""Links between documents and between vectors against a comparison of all pairs."""

from __future__ import annotations

import math
import re
from itertools import combinations

import numpy as np

from salesmart.llm import embedding_links, ngram_join
from tests.llm.conftest import prose


def all_pairs(ids, similar):
    """Each id's smallest reachable id and number of links."""
    root, links = {i: i for i in ids}, dict.fromkeys(ids, 0)
    for a, b in combinations(ids, 2):
        if similar(a, b):
            links[a] += 1
            links[b] += 1
            low, high = sorted((root[a], root[b]))
            root = {k: low if r == high else r for k, r in root.items()}
    return {i: (root[i], links[i]) for i in ids}


def test_ngram_groups_match_all_pairs(docs, texts):
    unique = docs.where("doc_id is not null and doc_id <> 1006")
    sets = {}
    for d, t in texts:
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (t or "").lower())
        sets[d] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    ids = [r.doc_id for r in unique.select("doc_id").collect()]
    want = all_pairs(ids, lambda a, b: sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]))
    got = {r.doc_id: (r.group_id, r.n_links) for r in ngram_join.ngram_groups(unique).collect()}
    assert got == want
    assert sum(n > 0 for _, n in want.values()) >= 30


def test_large_buckets_are_compared_in_tiles(docs, monkeypatch):
    rows = lambda: sorted(tuple(r) for r in ngram_join.ngram_groups(docs.where("doc_id is not null")).collect())
    whole = rows()
    monkeypatch.setattr(ngram_join, "TILE_SHINGLES", 100)
    assert rows() == whole


def test_one_document_of_each_group_stays(docs):
    groups = ngram_join.ngram_groups(docs)
    kept = ngram_join.one_per_group(docs, groups)
    leaders = groups.where("doc_id = group_id").select("doc_id").distinct().count()
    assert kept.columns == docs.columns
    assert kept.where("doc_id is not null").count() == leaders
    assert ngram_join.ngram_groups(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_are_linked_by_their_own_texts(spark):
    # Made-up texts: 5 has a copy of 3, a near copy of 9, and a text of its own.
    first, second, own = prose(1, 200), prose(2, 200), prose(3, 200)
    rows = [(3, first), (5, first), (5, second + " more"), (9, second), (5, own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = ngram_join.ngram_groups(docs)
    assert sorted(tuple(r)[:3] for r in groups.collect()) == [(3, 3, 1), (5, 3, 1), (5, 5, 0), (5, 5, 1), (9, 5, 1)]
    kept = {tuple(r) for r in ngram_join.one_per_group(docs, groups).collect()}
    assert kept == {(3, first), (5, second + " more"), (5, own)}


def test_band_counts_reach_the_recall():
    for threshold in (0.5, 0.8, 0.9):
        bands, rows = ngram_join.choose_bands(threshold, 0.99)
        assert 1 - (1 - threshold**rows) ** bands >= 0.99


def test_embedding_groups_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    near = [centres[i % 12] + rng.normal(size=8) * rng.choice([0.02, 0.1, 0.2]) for i in range(150)]
    rows = [(i, [float(x) for x in np.float32(v)], i % 2) for i, v in enumerate(near)]
    rows += [(200 + i, rows[0][1], 0) for i in range(5)]
    rows += [(300, [2 * x for x in rows[0][1]], 0), (301, [0.0] * 8, 0), (302, None, 0), (303, [], 0), (304, [1.0, None], 0)]
    rows += [(305, [math.nan] * 8, 0), (306, [math.inf] * 8, 0), (307, rows[0][1], None), (308, [1.0, 0.0], 0), (309, [1.0, 0.1], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    known = {i: (label, np.array(v, dtype=float)) for i, v, label in rows if v and label is not None and None not in v and np.isfinite(v).all() and any(v)}

    def similar(a, b):
        if a not in known or b not in known or known[a][0] != known[b][0] or len(known[a][1]) != len(known[b][1]):
            return False
        x, y = known[a][1], known[b][1]
        return x @ y / math.sqrt((x @ x) * (y @ y)) >= 0.98

    got = {r.vec_id: (r.component_id, r.n_links) for r in embedding_links.embedding_groups(frame).collect()}
    assert got == all_pairs([r[0] for r in rows], similar)
    assert embedding_links.embedding_groups(frame.limit(0)).count() == 0
