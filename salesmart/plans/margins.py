"""Gross margins by the cost and list price in effect when an order was placed.

Freight and tax stay out. Lines are summed per product and order moment first,
so the price and cost lookups meet one row per moment, not one per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.history import in_effect, with_price_runs

REVENUE, COST = "decimal(35,6)", "decimal(29,4)"


def costed_sales(orders: DataFrame, lines: DataFrame, cost_history: DataFrame) -> DataFrame:
    """Units, list value (at unit price), revenue and cost per product and order moment.

    Undated orders and sales without a cost, or with cost 0, are left out."""
    dated = orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date")
    sold = lines.select("order_id", "product_id", "quantity", "unit_price", "line_total").join(dated, "order_id")
    sums = sold.groupBy("product_id", "order_date").agg(
        F.sum("quantity").alias("units"),
        F.sum((F.col("quantity") * F.col("unit_price")).cast("decimal(19,4)")).alias("list_value"),
        F.sum("line_total").cast(REVENUE).alias("revenue"),
    )
    costed = in_effect(sums, cost_history, "standard_cost").where("standard_cost <> 0")
    return costed.withColumn("cost", (F.col("units") * F.col("standard_cost")).cast(COST)).drop("standard_cost")


def _margin(revenue: str, cost: str) -> Column:
    earned = F.col(revenue).cast("double") - F.col(cost).cast("double")
    return F.when(F.col(revenue) != 0, earned / F.col(revenue).cast("double"))


def product_margin_trend(orders: DataFrame, lines: DataFrame, price_history: DataFrame, cost_history: DataFrame) -> DataFrame:
    """Monthly margin per product and run of unchanged list price, with the
    change of price and the margin over the whole run before."""
    periods = with_price_runs(price_history)
    sales = in_effect(costed_sales(orders, lines, cost_history), periods, "run")
    total = lambda c, kind: F.sum(c).cast(kind).alias(c)
    sums = total("units", "bigint"), total("revenue", REVENUE), total("cost", COST)
    monthly = sales.groupBy("product_id", F.trunc("order_date", "month").alias("month"), "run").agg(*sums)
    runs = periods.groupBy("product_id", "run").agg(F.min("start_date").alias("period_start"), F.first("list_price").alias("list_price"))
    before = runs.select("product_id", (F.col("run") + 1).alias("run"), F.col("list_price").alias("old_price"))
    earned = monthly.where("run IS NOT NULL").groupBy("product_id", "run").agg(*sums[1:])
    earned = earned.select("product_id", (F.col("run") + 1).alias("run"), _margin("revenue", "cost").alias("previous_margin"))
    change = F.when(F.col("old_price") != 0, F.col("list_price").cast("double") / F.col("old_price").cast("double") - 1)
    known = runs.join(before, ["product_id", "run"], "left").join(earned, ["product_id", "run"], "left")
    return monthly.join(known, ["product_id", "run"], "left").select(
        "product_id", "month", "period_start", "list_price", change.alias("price_change"), "units", "revenue", "cost",
        _margin("revenue", "cost").alias("margin"), "previous_margin",
    )


def profit_bridge(orders: DataFrame, lines: DataFrame, categories: DataFrame, cost_history: DataFrame) -> DataFrame:
    """Why a category's gross profit changed from one year to the next.

    For products sold in both years the change is split into volume, price,
    discount and unit cost; the rest comes from products sold in only one of
    them. Unrounded, the effects add up to the change. ``categories`` has
    product_id and category_name."""
    amounts = ("units", "list_value", "revenue", "cost")
    sales = costed_sales(orders, lines, cost_history).groupBy("product_id", F.year("order_date").alias("year"))
    sales = sales.agg(*(F.sum(c).alias(c) for c in amounts)).withColumn("profit", (F.col("revenue") - F.col("cost")).cast(REVENUE))
    last = sales.select("product_id", (F.col("year") + 1).alias("year"), *(F.col(c).alias(f"{c}_0") for c in (*amounts, "profit")))
    both = sales.join(last, ["product_id", "year"], "full").join(categories.select("product_id", "category_name"), "product_id", "left")

    q0, q1 = F.col("units_0").cast("double"), F.col("units").cast("double")
    each = lambda c: (F.col(f"{c}_0").cast("double") / q0, F.col(c).cast("double") / q1)
    (p0, p1), (r0, r1), (c0, c1) = each("list_value"), each("revenue"), each("cost")
    compared = F.coalesce((q0 != 0) & (q1 != 0), F.lit(False))
    change = F.coalesce("profit", F.lit(0)).cast("double") - F.coalesce("profit_0", F.lit(0)).cast("double")
    effects = {
        "volume_effect": F.when(compared, (q1 - q0) * (r0 - c0)),
        "price_effect": F.when(compared, q1 * (p1 - p0)),
        "discount_effect": F.when(compared, q1 * ((p0 - r0) - (p1 - r1))),
        "cost_effect": F.when(compared, q1 * (c0 - c1)),
        "range_effect": F.when(~compared, change),
    }
    rounded = lambda e: F.round(F.coalesce(F.sum(e), F.lit(0.0)), 2).cast("decimal(29,2)")
    bridge = both.groupBy("category_name", "year").agg(
        F.sum("profit_0").cast(REVENUE).alias("previous_profit"),
        F.sum("profit").cast(REVENUE).alias("gross_profit"),
        *(rounded(e).alias(name) for name, e in effects.items()),
    )
    return bridge.where("previous_profit IS NOT NULL AND gross_profit IS NOT NULL")
