"""Market-basket mining over orders.

A basket is the set of distinct products of one order. Pairs are counted with
a join of each order's frequent products. Rules over larger sets come from
Spark ML's FP-growth, which partitions the baskets by item group and grows
conditional trees per group.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pairs must occur in at least this share of the orders (and at least twice).
DEFAULT_MIN_SHARE = 0.001


def baskets(lines: DataFrame, order_key: str = "order_id", item: str = "product_id") -> DataFrame:
    """One row per order: its distinct items as an array."""
    return lines.select(order_key, item).distinct().groupBy(order_key).agg(F.collect_list(item).alias("items"))


def default_min_orders(order_count: int, share: float = DEFAULT_MIN_SHARE) -> int:
    return max(2, math.ceil(share * order_count))


def _fpgrowth(basket_df: DataFrame, min_orders: int, order_count: int, min_confidence: float = 0.0):
    # FP-growth keeps itemsets with freq >= ceil(minSupport * n); half an order
    # below the bound makes that exactly min_orders.
    support = (min_orders - 0.5) / order_count
    return FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(basket_df)


def frequent_pairs(
    lines: DataFrame, min_orders: int | None = None, order_key: str = "order_id", item: str = "product_id"
) -> DataFrame:
    """Ordered product pairs bought together in at least ``min_orders``
    orders, with support, confidence and lift.

    Pairs are counted directly. Products in fewer orders than the bound can't
    be in such a pair and are dropped first."""
    bought = lines.select(F.col(order_key).alias("order"), F.col(item).alias("item")).where(F.col("item").isNotNull()).distinct()
    order_count = bought.select("order").distinct().count()
    bound = min_orders if min_orders is not None else default_min_orders(order_count)
    singles = bought.groupBy("item").agg(F.count("*").alias("item_orders")).where(F.col("item_orders") >= bound)
    kept = bought.join(singles, "item").select("order", "item")
    x, y = (kept.select("order", F.col("item").alias(c)) for c in ("x", "y"))
    pairs = x.join(y, "order").where("x < y").groupBy("x", "y").agg(F.count("*").alias("pair_orders"))
    pairs = pairs.where(F.col("pair_orders") >= bound)
    way = lambda a, b: F.struct(F.col(a).alias("product_a"), F.col(b).alias("product_b"))
    both_ways = pairs.select(F.explode(F.array(way("x", "y"), way("y", "x"))).alias("way"), "pair_orders").select("way.*", "pair_orders")
    a = singles.select(F.col("item").alias("product_a"), F.col("item_orders").alias("a_orders"))
    b = singles.select(F.col("item").alias("product_b"), F.col("item_orders").alias("b_orders"))
    n = F.lit(float(order_count))
    return (
        both_ways.join(a, "product_a")
        .join(b, "product_b")
        .select(
            "product_a",
            "product_b",
            "pair_orders",
            (F.col("pair_orders") / n).alias("support"),
            (F.col("pair_orders") / F.col("a_orders")).alias("confidence"),
            (F.col("pair_orders") / F.col("a_orders") / (F.col("b_orders") / n)).alias("lift"),
        )
    )


def association_rules(lines: DataFrame, min_orders: int | None = None, min_confidence: float = 0.1) -> DataFrame:
    """Rules X -> y over itemsets of any size bought in at least
    ``min_orders`` orders, with support, confidence and lift."""
    basket_df = baskets(lines).select("items")
    order_count = basket_df.count()
    bound = min_orders if min_orders is not None else default_min_orders(order_count)
    model = _fpgrowth(basket_df, max(bound, 1), max(order_count, 1), min_confidence)
    rules = model.associationRules
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.array_sort("consequent").alias("consequent"),
        F.size("antecedent").alias("antecedent_size"),
        F.round(F.col("support") * F.lit(order_count)).cast("bigint").alias("rule_orders"),
        "support",
        "confidence",
        "lift",
    )
