"""Reports over the fact and the line-profit view.

They answer the questions the mart exists for: do discounts change what is
sold and earned, does the territory matter, which products sell best where
and when, and how revenue moves over time. All are aggregates, which Spark
computes partially in every map task before shuffling the partial results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import season_of_year
from salesmart.operators.allocation import tax_share
from salesmart.operators.lookups import enrich

SEASONS = ("Winter", "Spring", "Summer", "Autumn")
HOT_PRODUCT = 1007
TOP_K = 5
# An order counts as shipped late when it ships more than this many days
# after its order date.
LATE_SHIP_DAYS = 7
# Days on each side of a list-price change over which sales are compared.
PRICE_CHANGE_WINDOW_DAYS = 28

SUM_TYPE = "decimal(29,4)"


def _ratio(num: "F.Column", den: "F.Column") -> "F.Column":
    """num / den as double, NULL when den is NULL or 0."""
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(
        num.cast("double") / den.cast("double")
    )


def sales_by_discount(profit: DataFrame) -> DataFrame:
    """Discounted against undiscounted lines: volume, revenue and profit."""
    grouped = profit.groupBy("discount_flag").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_total").alias("revenue"),
        F.sum("total_profit").alias("profit"),
    )
    return grouped.select(
        "discount_flag",
        "line_count",
        "order_count",
        "units",
        "revenue",
        "profit",
        (F.col("units") / F.col("line_count")).cast("double").alias("avg_quantity"),
        (F.col("revenue").cast("double") / F.col("line_count")).alias("avg_line_total"),
    )


def sales_by_territory(profit: DataFrame) -> DataFrame:
    """Orders, lines, units, revenue, freight, tax, profit and margin per
    territory; unknown and missing territories form one NULL group."""
    grouped = profit.groupBy("territory_name").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_total").alias("revenue"),
        F.sum("line_freight").alias("freight"),
        F.sum("line_tax").alias("tax"),
        F.sum("total_profit").alias("profit"),
    )
    return grouped.withColumn("margin", _ratio(F.col("profit"), F.col("revenue")))


def top_products(profit: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` best-selling products by revenue per territory and season,
    ties sharing a rank. The rank filter lets Spark keep only each task's
    local leaders before the shuffle to the ranking window."""
    per_product = profit.groupBy("territory_name", "season", "product_id").agg(
        F.first("product_name").alias("product_name"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_total").alias("revenue"),
    )
    order = Window.partitionBy("territory_name", "season").orderBy(F.col("revenue").desc())
    ranked = per_product.withColumn("rank", F.dense_rank().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "territory_name", "season", "rank", "product_id", "product_name", "units", "revenue"
    )


def season_category_sales(profit: DataFrame) -> DataFrame:
    """Revenue per category in each season, as four columns and a total."""
    sums = [
        F.coalesce(F.sum(F.when(F.col("season") == s, F.col("line_total"))), F.lit(0)).cast(SUM_TYPE).alias(s.lower())
        for s in SEASONS
    ]
    grouped = profit.groupBy("category_name").agg(*sums)
    total = sum((F.col(s.lower()) for s in SEASONS[1:]), F.col(SEASONS[0].lower()))
    return grouped.withColumn("total", total.cast(SUM_TYPE))


def monthly_sales_cube(profit: DataFrame) -> DataFrame:
    """Revenue and profit for every grouping set of month, territory and
    category; ``grouping_id`` flags the rolled-up columns (4 month, 2
    territory, 1 category).

    The lines are first summed per (month, territory, category), with a
    partial aggregation before the shuffle; the cube then expands those few
    rows into the eight grouping sets instead of expanding every line."""
    monthly = profit.withColumn("order_month", F.trunc("order_date", "month"))
    finest = monthly.groupBy("order_month", "territory_name", "category_name").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("line_total").alias("_revenue"),
        F.sum("total_profit").alias("_profit"),
    )
    return finest.cube("order_month", "territory_name", "category_name").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("_lines").cast("bigint").alias("line_count"),
        F.sum("_revenue").cast(SUM_TYPE).alias("revenue"),
        F.sum("_profit").cast(SUM_TYPE).alias("profit"),
    )


def _dated_lines(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("order_date").isNotNull() & F.col("line_id").isNotNull())


def daily_revenue_running(fact: DataFrame) -> DataFrame:
    """Daily revenue per territory and its running total. The window runs over
    the daily aggregate, one row per territory and day."""
    daily = _dated_lines(fact).groupBy("territory_name", "order_date").agg(F.sum("line_total").alias("revenue"))
    running = Window.partitionBy("territory_name").orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_revenue", F.sum("revenue").over(running).cast("decimal(38,4)"))


def monthly_growth(fact: DataFrame) -> DataFrame:
    """Monthly revenue per territory with month-over-month and
    year-over-year growth. Earlier months are matched by calendar, so a month
    without sales gives NULL rather than comparing with an older month."""
    monthly = (
        _dated_lines(fact)
        .withColumn("month", F.trunc("order_date", "month"))
        .groupBy("territory_name", "month")
        .agg(F.sum("line_total").alias("revenue"))
    )
    cur = monthly.alias("cur")

    def earlier(months: int, name: str) -> DataFrame:
        return monthly.select(
            F.col("territory_name").alias(f"{name}_t"),
            F.add_months(F.col("month"), months).alias(f"{name}_m"),
            F.col("revenue").alias(name),
        )

    prev_m = earlier(1, "prev_month_revenue")
    prev_y = earlier(12, "prev_year_revenue")
    joined = cur.join(
        prev_m,
        F.col("cur.territory_name").eqNullSafe(F.col("prev_month_revenue_t")) & (F.col("cur.month") == F.col("prev_month_revenue_m")),
        "left",
    ).join(
        prev_y,
        F.col("cur.territory_name").eqNullSafe(F.col("prev_year_revenue_t")) & (F.col("cur.month") == F.col("prev_year_revenue_m")),
        "left",
    )
    return joined.select(
        F.col("cur.territory_name").alias("territory_name"),
        F.col("cur.month").alias("month"),
        F.col("cur.revenue").alias("revenue"),
        "prev_month_revenue",
        "prev_year_revenue",
        (_ratio(F.col("cur.revenue"), F.col("prev_month_revenue")) - 1).alias("mom_growth"),
        (_ratio(F.col("cur.revenue"), F.col("prev_year_revenue")) - 1).alias("yoy_growth"),
    )


def margin_by_subcategory(profit: DataFrame) -> DataFrame:
    """Products, units, revenue, cost, profit and margin per category and
    subcategory."""
    grouped = profit.groupBy("category_name", "subcategory_name").agg(
        F.count_distinct("product_id").alias("product_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_total").alias("revenue"),
        F.sum("total_cost").alias("cost"),
        F.sum("total_profit").alias("profit"),
    )
    return grouped.withColumn("margin", _ratio(F.col("profit"), F.col("revenue")))


def sales_by_weekday(profit: DataFrame) -> DataFrame:
    """Orders, lines, revenue and profit per season and weekday."""
    return profit.groupBy("season", "weekday").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("line_total").alias("revenue"),
        F.sum("total_profit").alias("profit"),
    )


def offer_performance(fact: DataFrame) -> DataFrame:
    """Lines, units, revenue, list value and discount given per offer."""
    lines = fact.where(F.col("line_id").isNotNull())
    grouped = lines.groupBy("offer_id", "offer_description").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_total").alias("revenue"),
        F.sum(F.col("quantity") * F.col("unit_price")).cast(SUM_TYPE).alias("list_value"),
        F.avg("discount").alias("avg_discount"),
    )
    return grouped.select(
        "offer_id",
        "offer_description",
        "line_count",
        "units",
        "revenue",
        "list_value",
        (F.col("list_value") - F.col("revenue")).cast(SUM_TYPE).alias("discount_given"),
        "avg_discount",
    )


def hot_product_daily(
    orders: DataFrame, lines: DataFrame, territory: DataFrame, product_id: int = HOT_PRODUCT
) -> DataFrame:
    """Daily lines, units and revenue of one product per territory."""
    dated = enrich(
        orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date", "territory_id"),
        territory,
        "territory_id",
        {"territory_name": "name"},
        "territory",
    )
    sold = lines.where(F.col("product_id") == product_id).select("order_id", "quantity", "line_total")
    joined = sold.join(dated, "order_id", "inner")
    return joined.groupBy(F.col("order_date").cast("date").alias("order_date"), "territory_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_total").alias("revenue"),
    )


def discount_uplift_test(profit: DataFrame) -> DataFrame:
    """Per subcategory with both kinds of line: mean units of discounted and
    undiscounted lines, their sample variances, the uplift and Welch's t
    statistic."""
    q0 = F.when(F.col("discount_flag") == 0, F.col("quantity").cast("double"))
    q1 = F.when(F.col("discount_flag") == 1, F.col("quantity").cast("double"))
    grouped = profit.groupBy("subcategory_name").agg(
        F.count(q0).alias("n0"),
        F.count(q1).alias("n1"),
        F.avg(q0).alias("mean0"),
        F.avg(q1).alias("mean1"),
        F.var_samp(q0).alias("var0"),
        F.var_samp(q1).alias("var1"),
    )
    both = grouped.where((F.col("n0") > 0) & (F.col("n1") > 0))
    denom = F.sqrt(F.col("var0") / F.col("n0") + F.col("var1") / F.col("n1"))
    return both.select(
        "subcategory_name",
        "n0",
        "n1",
        "mean0",
        "mean1",
        "var0",
        "var1",
        _ratio(F.col("mean1"), F.col("mean0")).alias("_r"),
        F.when(denom.isNull() | (denom == 0), F.lit(None).cast("double"))
        .otherwise((F.col("mean1") - F.col("mean0")) / denom)
        .alias("t_stat"),
    ).select(
        "subcategory_name", "n0", "n1", "mean0", "mean1", "var0", "var1", (F.col("_r") - 1).alias("uplift"), "t_stat"
    )


# ------------------------------------------------------------- reconciliation


def freight_reconciliation(costed: DataFrame) -> DataFrame:
    """Per order with costed lines: freight stored, freight allocated, lines
    with NULL freight, and the gap."""
    grouped = costed.groupBy("order_id", "order_freight").agg(
        F.sum("line_freight").alias("allocated"),
        F.count(F.when(F.col("line_freight").isNull(), F.lit(1))).alias("null_lines"),
    )
    return grouped.withColumn("gap", (F.col("order_freight") - F.col("allocated")).cast("decimal(30,4)"))


def tax_reconciliation(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per order with costed lines: tax stored, tax allocated to costed lines,
    the gap, and the order's lines dropped for lack of a costed product."""
    products = dim.select("product_id").withColumn("_costed", F.lit(True))
    lines = fact.where(F.col("line_id").isNotNull()).join(products, "product_id", "left")
    grouped = lines.groupBy("order_id", "order_tax").agg(
        F.sum(F.when(F.col("_costed").isNotNull(), tax_share())).alias("allocated"),
        F.count(F.when(F.col("_costed").isNull(), F.lit(1))).alias("dropped_lines"),
        F.count(F.col("_costed")).alias("_kept"),
    )
    return grouped.where(F.col("_kept") > 0).select(
        "order_id",
        "order_tax",
        "allocated",
        (F.col("order_tax") - F.col("allocated")).cast("decimal(30,4)").alias("gap"),
        "dropped_lines",
    )


# --------------------------------------------------------------- fulfilment


def fulfilment_lag(orders: DataFrame, territory: DataFrame, late_after_days: int = LATE_SHIP_DAYS) -> DataFrame:
    """Per territory and order month: dated current orders, mean and longest
    whole days from order date to ship date, and how many (and what share)
    shipped more than ``late_after_days`` days after they were ordered."""
    dated = orders.where(F.col("order_date").isNotNull()).select("order_date", "ship_date", "territory_id")
    named = enrich(dated, territory, "territory_id", {"territory_name": "name"}, "territory")
    order_day = F.col("order_date").cast("date")
    ship_days = F.datediff(F.col("ship_date").cast("date"), order_day)
    grouped = (
        named.select("territory_name", F.trunc(order_day, "month").alias("order_month"), ship_days.alias("ship_days"))
        .groupBy("territory_name", "order_month")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.avg("ship_days").alias("avg_ship_days"),
            F.max("ship_days").alias("max_ship_days"),
            F.count(F.when(F.col("ship_days") > late_after_days, F.lit(1))).alias("late_order_count"),
        )
    )
    return grouped.withColumn("late_share", _ratio(F.col("late_order_count"), F.col("order_count")))


def online_vs_store_sales(profit: DataFrame, orders: DataFrame) -> DataFrame:
    """Online against offline orders per territory and season: orders, lines,
    units, revenue, profit, margin and the share of lines sold at a discount.
    The channel comes from the current order header of each line."""
    channel = orders.select("order_id", "online_order")
    joined = profit.join(channel, "order_id", "inner")
    grouped = joined.groupBy("online_order", "territory_name", "season").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_total").alias("revenue"),
        F.sum("total_profit").alias("profit"),
        F.avg(F.col("discount_flag").cast("double")).alias("discounted_share"),
    )
    return grouped.withColumn("margin", _ratio(F.col("profit"), F.col("revenue")))


def order_status_summary(orders: DataFrame) -> DataFrame:
    """Current orders per status and order month: their number, share of the
    month's orders, amount due and calendar days to ship."""
    days = F.datediff("ship_date", "order_date")
    per_status = orders.groupBy("status", F.trunc(F.col("order_date").cast("date"), "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_due").cast("decimal(29,4)").alias("amount_due"),
        F.avg(days).alias("avg_days_to_ship"),
        F.max(days).alias("max_days_to_ship"),
    )
    share = F.col("order_count") / F.sum("order_count").over(Window.partitionBy("order_month"))
    return per_status.select(
        "status", "order_month", "order_count", share.alias("month_share"), "amount_due", "avg_days_to_ship", "max_days_to_ship"
    )


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first dated current order:
    per cohort and whole months since that month, how many of the cohort's
    customers ordered, and that count as a share of the cohort.

    Orders collapse to distinct (customer, month) pairs before any join, so
    a customer with a very large number of orders contributes at most one
    row per month."""
    active = (
        orders.where(F.col("order_date").isNotNull())
        .select("customer_id", F.trunc(F.col("order_date").cast("date"), "month").alias("month"))
        .distinct()
    )
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    counts = (
        active.join(first, "customer_id", "inner")
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return counts.join(sizes, "cohort_month", "inner").select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        _ratio(F.col("active_customers"), F.col("cohort_size")).alias("retention"),
    )


def list_price_changes(history: DataFrame) -> DataFrame:
    """Each start of a price period whose list price differs from the
    product's previous period: product_id, change_date, old and new price.
    The window runs over the price history, a few rows per product."""
    periods = history.dropDuplicates(["product_id", "start_date"]).select("product_id", "start_date", "list_price")
    previous = F.lag("list_price").over(Window.partitionBy("product_id").orderBy("start_date"))
    return (
        periods.withColumn("old_price", previous)
        .where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("list_price")))
        .select(
            "product_id",
            F.col("start_date").cast("date").alias("change_date"),
            "old_price",
            F.col("list_price").alias("new_price"),
        )
    )


def price_change_impact(
    lines: DataFrame, orders: DataFrame, history: DataFrame, window_days: int = PRICE_CHANGE_WINDOW_DAYS
) -> DataFrame:
    """Units of the product sold in the ``window_days`` days before each
    list-price change and in the ``window_days`` days from it, with the
    relative change. A window that reaches beyond the first or last day with
    orders has no units: NULL, not a sum over the part that is known. Lines are
    first reduced to units per product and day, so the join with the changes
    never sees more than one row per product and day, however many lines the
    best seller has."""
    dated = orders.where(F.col("order_date").isNotNull()).select(
        "order_id", F.col("order_date").cast("date").alias("day")
    )
    daily = (
        lines.select("order_id", "product_id", "quantity")
        .join(dated, "order_id", "inner")
        .groupBy("product_id", "day")
        .agg(F.sum("quantity").alias("units"))
    )
    changes = list_price_changes(history)
    near = (F.col("day") >= F.date_sub(F.col("change_date"), window_days)) & (
        F.col("day") < F.date_add(F.col("change_date"), window_days)
    )
    joined = changes.join(daily, (changes["product_id"] == daily["product_id"]) & near, "left").drop(daily["product_id"])
    before = F.sum(F.when(F.col("day") < F.col("change_date"), F.col("units")))
    after = F.sum(F.when(F.col("day") >= F.col("change_date"), F.col("units")))
    grouped = joined.groupBy("product_id", "change_date", "old_price", "new_price").agg(
        F.coalesce(before, F.lit(0)).cast("bigint").alias("units_before"),
        F.coalesce(after, F.lit(0)).cast("bigint").alias("units_after"),
    )
    first_day, last_day = dated.agg(F.min("day")).scalar(), dated.agg(F.max("day")).scalar()
    grouped = grouped.withColumns(
        {
            "units_before": F.when(F.date_sub("change_date", window_days) >= first_day, F.col("units_before")),
            "units_after": F.when(F.date_add("change_date", window_days - 1) <= last_day, F.col("units_after")),
        }
    )
    return grouped.withColumn("unit_change", _ratio(F.col("units_after") - F.col("units_before"), F.col("units_before")))


def product_affinity(orders: DataFrame, lines: DataFrame, territory: DataFrame) -> DataFrame:
    """Units of every product at every level of a factor (territory or season)
    against the units that the sizes of both explain.

    Products and levels that never meet are listed too, with 0 units. Levels
    are the few territories and seasons, so they are small enough to broadcast."""
    named = enrich(orders, territory, "territory_id", {"territory_name": "name"}, "territory")
    levels = F.array(
        F.struct(F.lit("territory").alias("factor"), F.col("territory_name").alias("level")),
        F.struct(F.lit("season").alias("factor"), season_of_year(F.col("order_date")).alias("level")),
    )
    sold = lines.select("order_id", "product_id", "quantity").join(named.select("order_id", levels.alias("levels")), "order_id")
    met = sold.groupBy("product_id", "levels").agg(F.count("*").alias("line_count"), F.sum("quantity").alias("units"))
    met = met.select("product_id", F.explode("levels").alias("at"), "line_count", "units").groupBy("at.factor", "at.level", "product_id")
    met = met.agg(F.sum("line_count").alias("line_count"), F.sum("units").alias("units"))
    by_level = met.groupBy("factor", "level").agg(F.sum("units").alias("level_units"))
    by_level = by_level.withColumn("all_units", F.sum("level_units").over(Window.partitionBy("factor")))
    by_product = met.groupBy("factor", "product_id").agg(F.sum("units").alias("product_units"))
    grid = by_product.join(F.broadcast(by_level), "factor").withColumnsRenamed({"factor": "_factor", "level": "_level", "product_id": "_product"})
    pair = (F.col("_factor") == F.col("factor")) & F.col("_level").eqNullSafe(F.col("level")) & (F.col("_product") == F.col("product_id"))
    units = F.coalesce("units", F.lit(0).cast("bigint"))
    expected = F.when(F.col("all_units") == 0, 0.0).otherwise(F.col("product_units").cast("double") * F.col("level_units") / F.col("all_units"))
    return grid.join(met, pair, "left").withColumn("expected_units", expected).select(
        F.col("_factor").alias("factor"),
        F.col("_level").alias("level"),
        F.col("_product").alias("product_id"),
        F.coalesce("line_count", F.lit(0).cast("bigint")).alias("line_count"),
        units.alias("units"),
        "expected_units",
        F.when(F.col("expected_units") != 0, units / F.col("expected_units")).alias("affinity"),
    )
