"""Quality, mixing, packing, shards, URL rules and the whole pipeline."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salesmart.llm import curriculum, jobs, outliers, packing, quality_model, sharding, url_filter
from tests.llm.conftest import prose


def test_quality_model_on_held_out_documents(spark, medium_dir):
    read = lambda name: spark.read.parquet(os.path.join(medium_dir, f"{name}.parquet"))
    scored = quality_model.document_quality(read("documents"), read("labels")).join(read("labels"), "doc_id")
    right = scored.where("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right >= 0.95


def test_quality_model_without_labels(spark, docs, texts):
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    rows = quality_model.document_quality(docs, labels).collect()
    assert len(rows) == len(texts) and {r.score for r in rows} == {0.5}


def test_robust_estimate_ignores_a_fifth_of_outliers():
    rng = np.random.default_rng(0)
    d = len(outliers.MEASURES)
    mean, _ = outliers.robust_estimate(np.vstack([rng.normal(0, 1, (400, d)), rng.normal(9, 1, (100, d))]))
    assert np.abs(mean).max() < 0.3


def test_quality_rules_reject_odd_style(spark, docs, texts):
    noise = [(500 + i, " ".join(f"{w}!!" for w in texts[i][1].upper().split()), "en", "a") for i in range(5)]
    more = docs.select("doc_id", "text", "lang", "source").unionByName(spark.createDataFrame(noise, "doc_id long, text string, lang string, source string"))
    rows = {r.doc_id: r for r in outliers.judge_quality(more, least_group=20).collect()}
    assert not any(rows[500 + i].kept for i in range(5))
    assert sum(rows[i].kept for i in range(60)) >= 58
    assert rows[1000].base_failed and rows[1001].n_words == 0 and rows[1005].n_words == 6000
    assert outliers.judge_quality(docs.limit(0)).count() == 0


def test_small_source_is_judged_by_its_own_style(spark):
    # Made-up texts: one source of plain prose and a smaller one that writes all in capitals.
    rows = [(i, prose(i, 80 + i), "en", "plain") for i in range(60)]
    rows += [(100 + i, " ".join(f"{w}!!" for w in prose(i, 80 + i).upper().split()), "en", "loud") for i in range(20)]
    judged = outliers.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert sum(r.kept for r in judged if r.doc_id >= 100) >= 19
    assert sum(r.kept for r in judged if r.doc_id < 100) >= 58


def test_targets_reshare_what_small_sources_lack():
    assert curriculum.source_targets([10, 100, 100], [1, 1, 1], 3) == [30, 90, 90]
    assert curriculum.source_targets([0, 0], [1, 2], 3) == [0, 0]


def test_positions_invert_the_cumulative_demand():
    schedule = ((0.0, 1.0), (0.5, 3.0), (1.0, 0.0))
    shares = np.linspace(0, 1, 9)
    for share, p in zip(shares, curriculum.positions(schedule, shares)):
        t = np.linspace(0, p, 20_001)
        assert abs(np.trapezoid(np.interp(t, [0, 0.5, 1], [1, 3, 0]), t) / curriculum.total_weight(schedule) - share) < 1e-6


def test_mix_meets_its_targets(docs, texts):
    plan = curriculum.mix_plan(docs).cache()
    rows = plan.collect()
    assert len(rows) == len(texts) and all(0 <= r.copies <= 3 for r in rows)
    taken, target = defaultdict(int), {}
    for r in rows:
        taken[r.source] += r.copies * r["size"]
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= max(30, 0.03 * target[s]) for s in ("a", "b", "c"))
    ordered = curriculum.training_order(docs, plan)
    assert ordered.count() == sum(r.copies for r in rows)
    at = [r.position for r in ordered.collect()]
    assert at == sorted(at)
    assert curriculum.mixed_words(docs.limit(0)).count() == 0


def test_mixed_words_come_in_training_order(docs):
    rows = curriculum.mixed_words(docs).collect()
    read = [r for r in rows if r.taken]
    first = [r.positions[0] for r in read]
    assert rows[: len(read)] == read and first == sorted(first)
    assert all(len(r.positions) * r["size"] == r.taken and r.positions == sorted(r.positions) for r in read)
    ordered = curriculum.training_order(docs, curriculum.mix_plan(docs)).collect()
    assert sorted(p for r in rows for p in r.positions) == [r.position for r in ordered]
    # Constant weights with the same means take the same words at other places.
    constant = curriculum.mixed_words(docs, [((0.0, w), (1.0, w)) for w in (1.0, 2.0, 3.0)]).collect()
    words = lambda rows: sorted((r.doc_id or -1, r.taken) for r in rows)
    assert words(constant) == words(rows)
    assert sorted(p for r in constant for p in r.positions) != sorted(p for r in rows for p in r.positions)


def test_small_sources_are_read_to_the_end_of_the_run(spark):
    rows = [(i, f"s{i % 20:02}", prose(i, 5 + i % 9)) for i in range(400)]
    rows = curriculum.mixed_words(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    at = [p for r in rows for p in r.positions]
    assert len({(r.doc_id % 20, p) for r in rows for p in r.positions}) == len(at)
    assert min(at) < 0.03 and 0.98 < max(at) < 1


def test_no_sequence_is_longer_than_the_context(spark):
    encode = packing._tokenizer(packing.read_ranks())[0].encode_ordinary
    made_up = ["日本語の文章には空白がありません。" * 900, "x" * 9000, "word " * 3000, "\n \t" * 2000, "a\n\nb  c", "", None, prose(1, 5000), "é" * 2001]
    docs = spark.createDataFrame(list(enumerate(made_up)), "doc_id long, text string")
    cut = packing.sequences(docs, context=512).collect()
    assert all(len(encode(r.text)) <= r.n_tokens <= 512 for r in cut)
    joined = defaultdict(str)
    for r in sorted(cut, key=lambda r: (r.doc_id, r.piece)):
        joined[r.doc_id] += r.text
    assert joined == {i: t or "" for i, t in enumerate(made_up)}
    assert sum(r.n_tokens for r in cut if r.doc_id == 7) == len(encode(made_up[7]))


def test_batches_follow_the_training_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(packing, "BATCHES_PER_BLOCK", 4)
    rows = spark.range(0, 3000, numPartitions=7).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"))
    rows.write.parquet(str(tmp_path / "rows"))
    placed = packing.with_order(spark.read.parquet(str(tmp_path / "rows")), "at")
    assert placed.where("abs(at - doc_id / 3000) > 1e-9").count() == 0
    packed = packing.length_batches(packing.sequences(placed, 64), budget=100, position="at")
    blocks = packed.groupBy(F.split("batch", "-")[1].cast("int").alias("block")).agg(F.min("at").alias("low"), F.max("at").alias("high")).orderBy("block").collect()
    assert len(blocks) > 5 and all(a.high < b.low for a, b in zip(blocks, blocks[1:]))


def test_boundaries_have_the_least_padding():
    rng = np.random.default_rng(0)
    for _ in range(30):
        n, k = int(rng.integers(1, 9)), int(rng.integers(1, 5))
        lengths, counts = np.sort(rng.choice(np.arange(1, 40), n, replace=False)), rng.integers(1, 9, n)
        padded = lambda tops: sum(c * min(t for t in tops if t >= x) for x, c in zip(lengths, counts))
        best = min(padded([*tops, lengths[-1]]) for r in range(min(k, n)) for tops in combinations(lengths[:-1], r))
        assert padded(packing.best_boundaries(lengths, counts, k)) == best


def test_sequences_join_to_the_whole_text(docs, texts):
    cut = packing.sequences(docs, context=50).cache()
    joined = defaultdict(str)
    for r in cut.where("doc_id <> 1006").orderBy("doc_id", "piece").collect():
        joined[r.doc_id] += r.text
    assert joined == {d: t or "" for d, t in texts if d not in (None, 1006)}
    packed = packing.length_batches(cut, budget=500, buckets=4)
    assert packed.count() == cut.count()
    sizes = packed.groupBy("batch").agg(F.sum("bucket_tokens").alias("n"), F.max("n_tokens").alias("most"), F.max("bucket_tokens").alias("top"))
    assert sizes.where("n > 500 or most > top").count() == 0
    assert packing.length_batches(cut.limit(0)).count() == 0


@pytest.mark.parametrize("limit", [400, 5_000, 10**9])
def test_shards_fit_their_limit(spark, docs, texts, limit):
    # One row a thousand times: no hash can tell the copies apart.
    same = spark.range(1000).select(F.lit(7).alias("doc_id"), F.lit("y" * 100).alias("text"))
    rows = docs.unionByName(same, allowMissingColumns=True)
    shards = sharding.with_shards(rows, ["doc_id", "text"], F.octet_length("text"), limit).cache()
    sums = shards.groupBy("shard").agg(F.sum("bytes").alias("b"), F.count("*").alias("n"), F.max("shard_bytes").alias("told")).collect()
    assert sum(r.n for r in sums) == len(texts) + 1000
    assert all((r.b <= limit or r.n == 1) and r.b == r.told for r in sums)


def test_equal_rows_are_dealt_whichever_depth_finds_them(spark):
    keyed = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("z" * 300).alias("text"))
    # Two rows that only a late bit tells apart, so that the search goes on after it has found the equal rows.
    bits = F.shiftright(F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 60) - 1)), 60 - 11)
    close = keyed.groupBy(bits.alias("first_bits")).agg(F.collect_list("doc_id").alias("ids")).where("size(ids) > 1").orderBy("first_bits").first().ids[:2]
    same = spark.range(20).select(F.lit(-7).cast("long").alias("doc_id"), F.lit("y" * 100).alias("text"))
    rows = same.unionByName(keyed.where(F.col("doc_id").isin(close)))
    shards = sharding.with_shards(rows, ["doc_id", "text"], F.octet_length("text"), 400).collect()
    sums = defaultdict(int)
    for row in shards:
        sums[row.shard] += row.bytes
    assert len(shards) == 22 and max(sums.values()) <= 400
    assert all(row.shard_bytes == sums[row.shard] for row in shards)


def test_shards_are_written_with_their_texts(spark, docs, texts, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    told = jobs.shard_documents(spark, str(tmp_path), limit=5_000)
    files = told.inputFiles()
    folders = {os.path.dirname(f) for f in files}
    assert {os.path.basename(f) for f in folders} == {f"shard={r.shard}" for r in told.collect()}
    assert len(files) == len(folders) > 10
    stored = spark.read.parquet(*files).select("doc_id", "text").collect()
    assert sorted(map(str, stored)) == sorted(map(str, docs.select("doc_id", "text").collect()))


def test_no_shards_of_an_empty_table(docs):
    assert sharding.with_shards(docs.limit(0), ["doc_id"], F.octet_length("text"), 10).count() == 0


def test_longest_rule_decides(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    urls = [
        None, "", "no scheme", "http://NET/", "http://x.net", "http://example.net/en/", "http://example.net/en", "http://net?/",
        "http://a.b.example.com/de/x/y?z", "http://notexample.com/de/", "http://a.org//fr/", "http://www.org/fr/#top", "a://b\nc.net/\n?x",
        "http://example.net/en/" + "a/" * 5000, "http://" + "a." * 5000 + "net/",
    ]

    def plain(url):
        m = re.match(r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2])
        host, path = m[1].lower(), m[2]
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[1:] if fits else (None, "allow")))

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    assert {r.page_id: tuple(r)[1:] for r in url_filter.filter_urls(pages, listed).collect()} == {i: plain(u) for i, u in enumerate(urls)}
    assert {r.verdict for r in url_filter.filter_urls(pages, listed.limit(0)).collect()} == {"allow"}


def test_each_stage_keeps_the_columns(spark, docs, tmp_path):
    at = docs
    for name, stage in corpus_pipeline.STAGES:
        before, at = at, stage(spark, at, "")
        if name != corpus_pipeline.STAGES[-1][0]:
            assert at.columns == docs.columns
        at.write.parquet(str(tmp_path / name))
        at = spark.read.parquet(str(tmp_path / name))
        assert 0 < at.count()
    assert {"batch", "bucket_tokens", "text"} <= set(at.columns)


def test_stages_leave_columns_with_their_working_names_alone(spark, docs):
    clashing = docs.withColumns({c: F.lit("other") for c in ("row", "_row", "_key", "row_key", "position", "_order", "_block")})
    for _, stage in corpus_pipeline.STAGES:
        done = stage(spark, clashing, "")
        assert {tuple(r) for r in done.select("row", "_row", "_key", "row_key", "position", "_order", "_block").distinct().collect()} == {("other",) * 7}


def test_stages_take_an_empty_table(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0
