"""Sketches, basket mining, graph groups and models.

Sketch results are checked against exact answers computed here; pairs against
their reference SQL; groups against a union-find over the exact pairs; the
models against rows built by the test with a known answer.
"""

from __future__ import annotations

import bisect
import datetime as dt
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.operators import baskets
from salesmart.operators.graph import connected_components
from salesmart.operators.lookups import enrich
from tests.oracle import assert_matches, duckdb_rows


def test_approx_customers_within_bound(spark, medium_dir):
    approx = {(r.territory_name, r.month): (r.order_count, r.approx_customers)
              for r in jobs.approx_customers_by_territory(spark, medium_dir).collect()}
    orders = jobs.current_orders(spark, medium_dir).where(F.col("order_date").isNotNull())
    exact = enrich(orders, jobs._tables(spark, medium_dir).territory, "territory_id",
                             {"territory_name": "name"}, "territory")
    exact = exact.groupBy("territory_name", F.trunc(F.col("order_date").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("d"))
    rows = exact.collect()
    assert len(rows) == len(approx)
    for r in rows:
        n, est = approx[(r.territory_name, r.month)]
        assert n == r.n
        assert abs(est - r.d) <= 0.06 * r.d


def test_frequent_item_summary_under_skew(spark):
    # Made-up lines: one product carries a third of all units, the rest is a
    # long tail of small products.
    rng = random.Random(3)
    rows = [(1, 5)] * 3000 + [(rng.randint(2, 5000), rng.randint(1, 9)) for _ in range(6000)]
    df = spark.createDataFrame(rows, "product_id long, quantity int").repartition(7)
    from salesmart.operators.sketches import frequent_items
    summary = {r.product_id: r.est_weight for r in frequent_items(df, "product_id", "quantity", 50).collect()}
    total = sum(q for _, q in rows)
    exact = pd.DataFrame(rows, columns=["p", "q"]).groupby("p").q.sum()
    assert 1 in summary and len(summary) <= 50 * 7
    for p, est in summary.items():
        assert 0 <= exact[p] - est <= total / 51


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_frequent_pairs_match_reference(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_matches(jobs.frequent_product_pairs(spark, base), base, "frequent_product_pairs")


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return find


def test_co_purchase_groups_match_union_find(spark, small_dir):
    got = {r.product_id: (r.group_id, r.group_size) for r in jobs.co_purchase_groups(spark, small_dir, 3).collect()}
    lines = jobs.current_order_lines(spark, small_dir).select("order_id", "product_id").distinct().toPandas()
    joined = lines.merge(lines, on="order_id")
    joined = joined[joined.product_id_x < joined.product_id_y]
    counts = joined.groupby(["product_id_x", "product_id_y"]).size()
    edges = [k for k, v in counts.items() if v >= 3]
    find = _components(edges)
    products = sorted(set(lines.product_id))
    assert sorted(got) == products
    members: dict = {}
    for p in products:
        members.setdefault(find(p), []).append(p)
    for root, group in members.items():
        for p in group:
            assert got[p] == (min(group), len(group))


def test_basket_rules_are_consistent(spark, small_dir):
    rules = jobs.basket_rules_mining(spark, small_dir).collect()
    lines = jobs.current_order_lines(spark, small_dir).select("order_id", "product_id").distinct().toPandas()
    sets = [set(g) for _, g in lines.groupby("order_id").product_id]
    n = len(sets)
    assert rules
    for r in rules[:200]:
        ante, cons = set(r.antecedent), set(r.consequent)
        both = sum(1 for s in sets if ante | cons <= s)
        ante_n = sum(1 for s in sets if ante <= s)
        cons_n = sum(1 for s in sets if cons <= s)
        assert r.rule_orders == both
        assert math.isclose(r.support, both / n)
        assert math.isclose(r.confidence, both / ante_n)
        assert math.isclose(r.lift, (both / ante_n) / (cons_n / n))


def test_a_long_chain_is_one_component(spark):
    nodes = spark.range(1, 2002).withColumnRenamed("id", "node")
    edges = nodes.where("node < 2000").selectExpr("node as src", "node + 1 as dst")
    sizes = connected_components(nodes, edges).groupBy("component").count().collect()
    assert {tuple(r) for r in sizes} == {(1, 2000), (2001, 1)}


def test_pairs_of_a_large_repeated_order(spark):
    lines = spark.range(5).crossJoin(spark.range(30).withColumnRenamed("id", "product_id")).withColumnRenamed("id", "order_id")
    pairs = baskets.frequent_pairs(lines, 5)
    assert pairs.count() == 30 * 29 and pairs.where("pair_orders <> 5 or lift <> 1").count() == 0


def test_models_on_the_tables(spark, small_dir):
    from salesmart import jobs

    t = jobs._tables(spark, small_dir)
    last = jobs.load_current_orders(t).join(jobs.load_current_lines(t), "order_id").selectExpr(
        "trunc(max(order_date), 'month') AS m"
    ).first()[0]
    months = {r.month for r in jobs.demand_forecast(spark, small_dir).select("month").distinct().collect()}
    assert len(months) == 3 and min(months) > last
    effects = {r.term: r.estimate for r in jobs.discount_effect_model(spark, small_dir).collect()}
    assert effects["discount"] > 0
    segments = jobs.product_segments(spark, small_dir).collect()
    free = {r.product_id for r in t.product.where("standard_cost = 0").collect()}
    assert all(r.margin is None for r in segments if r.product_id in free)


def test_segments_read_the_lines_once(spark, small_dir):
    files = jobs.product_segments(spark, small_dir).inputFiles()
    assert files and not any("order_detail" in f for f in files)
