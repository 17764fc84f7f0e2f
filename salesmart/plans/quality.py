"""Audits, previews and profiles of the raw feeds and the mart.

These are the checks a data team runs before and after a load: do line
totals follow from price, quantity and discount; which offer tags contradict
the quantity; what would a correction change (shown side by side, never
written); which rows are incomplete, late, corrected, repeated or orphaned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import contains_ignore_case, season_of_year, weekday_name
from salesmart.operators.history import price_in_effect
from salesmart.operators.lookups import checked_lookup
from salesmart.plans.marts import (
    SEAT_CATEGORY_ID,
    SEAT_FRAGMENT,
    SEAT_SUBCATEGORY_ID,
    pound_weight,
    repaired_offer_id,
    seat_rule,
    small_volume_mistag,
)

VOLUME_OFFERS = (2, 3, 4, 5, 6)
SUSPECT_PRODUCTS = (513, 523)
LATE_AFTER_DAYS = 30


def line_residual(digits: int = 0, line_total: str = "line_total") -> "F.Column":
    """line_total - quantity * unit_price * (1 - discount) in double precision,
    rounded half away from zero to ``digits`` places, with -0 shown as 0."""
    raw = F.col(line_total).cast("double") - F.col("quantity") * F.col("unit_price").cast("double") * (
        F.lit(1.0) - F.col("discount")
    )
    rounded = F.round(raw, digits)
    return F.when(rounded == 0, F.lit(0.0)).otherwise(rounded)


def audit_line_totals(fact: DataFrame, digits: int = 0) -> DataFrame:
    """Distinct rounded residuals of the fact's line totals. Clean lines give
    0 and orders without lines NULL; anything else is a wrong total."""
    return fact.select(line_residual(digits).alias("residual")).distinct()


def volume_offer_lines(fact: DataFrame, offers: tuple[int, ...] = VOLUME_OFFERS) -> DataFrame:
    """Fact rows tagged with a volume offer, by quantity."""
    return fact.where(F.col("offer_id").isin(*offers)).orderBy("quantity")


def small_volume_discounts(lines: DataFrame) -> DataFrame:
    """The discounts actually given on lines wrongly tagged with the small
    volume offer. Only 0 means the tag was never honoured."""
    return lines.where(small_volume_mistag()).select("discount").distinct()


def small_volume_source_lines(lines: DataFrame) -> DataFrame:
    """The current lines the offer repair will change."""
    return lines.where(small_volume_mistag())


def preview_offer_repair(lines: DataFrame) -> DataFrame:
    """Old and new offer id of every current line, and whether it changes."""
    new = repaired_offer_id()
    return lines.select(
        "line_id",
        "quantity",
        F.col("offer_id").alias("old_offer_id"),
        new.alias("new_offer_id"),
        (~F.col("offer_id").eqNullSafe(new)).alias("changed"),
    )


def preview_weight_normalization(dim: DataFrame) -> DataFrame:
    """Stored weight and unit next to the pound weight cleaning would set."""
    new_weight = pound_weight()
    return dim.select(
        "product_id",
        F.col("weight").alias("old_weight"),
        F.col("weight_unit").alias("old_unit"),
        new_weight.alias("new_weight"),
        F.lit("LB").alias("new_unit"),
        (~F.col("weight").eqNullSafe(new_weight)).alias("changed"),
    )


def preview_seat_imputation(dim: DataFrame) -> DataFrame:
    """The dimension rows the seat rule would file under Saddles."""
    return dim.where(seat_rule()).select(
        "product_id",
        "product_name",
        F.col("subcategory_id").alias("old_subcategory_id"),
        F.col("category_id").alias("old_category_id"),
        F.lit(SEAT_SUBCATEGORY_ID).alias("new_subcategory_id"),
        F.lit(SEAT_CATEGORY_ID).alias("new_category_id"),
    )


def weight_unit_values(product: DataFrame) -> DataFrame:
    """Weight units of costed products exactly as stored (blanks and case kept)."""
    return product.where(F.col("standard_cost") > 0).select("weight_unit").distinct()


def incomplete_products(dim: DataFrame) -> DataFrame:
    """Dimension rows missing a category or subcategory name."""
    return dim.where(F.col("category_name").isNull() | F.col("subcategory_name").isNull())


def seat_products(dim: DataFrame, fragment: str = SEAT_FRAGMENT) -> DataFrame:
    """Dimension rows whose name contains ``fragment``, ignoring case."""
    return dim.where(contains_ignore_case(F.col("product_name"), fragment))


def products_between_ids(product: DataFrame, lo: int = SUSPECT_PRODUCTS[0], hi: int = SUSPECT_PRODUCTS[1]) -> DataFrame:
    """Raw product rows with lo < product_id < hi (both bounds excluded)."""
    return product.where((F.col("product_id") > lo) & (F.col("product_id") < hi))


def season_of_order(orders: DataFrame) -> DataFrame:
    """Each current order with its season and weekday."""
    date = F.col("order_date").cast("date")
    return orders.select(
        "order_id",
        date.alias("order_date"),
        season_of_year(date).alias("season"),
        weekday_name(date).alias("weekday"),
    )


def orders_without_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Current orders no current line points to."""
    return orders.join(lines.select("order_id").distinct(), "order_id", "left_anti").select(
        "order_id", "order_date", "territory_id", "subtotal", "total_due"
    )


def unknown_territory_orders(orders: DataFrame, territory: DataFrame) -> DataFrame:
    """Per territory id that names no territory (NULL included): current
    orders carrying it and their summed subtotal."""
    known = checked_lookup(territory, "territory_id", {}, "territory")
    return (
        orders.join(known, "territory_id", "left_anti")
        .groupBy("territory_id")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("subtotal").alias("revenue"))
    )


def header_reconciliation(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Current orders whose total due is not subtotal + tax + freight, or whose
    subtotal is not the rounded sum of their current line totals."""
    sums = lines.groupBy("order_id").agg(F.sum("line_total").alias("_sum"))
    line_sum = F.coalesce(F.round(F.col("_sum"), 4), F.lit(0)).cast("decimal(29,4)")
    checked = orders.join(sums, "order_id", "left").select(
        "order_id",
        "subtotal",
        line_sum.alias("line_sum"),
        (F.col("total_due") - (F.col("subtotal") + F.col("tax") + F.col("freight"))).cast("decimal(21,4)").alias("due_gap"),
    )
    checked = checked.withColumn("subtotal_gap", (F.col("subtotal") - F.col("line_sum")).cast("decimal(30,4)"))
    return checked.where((F.col("due_gap") != 0) | (F.col("subtotal_gap") != 0))


def late_arriving_lines(detail: DataFrame, orders: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Every recorded line version (repeats once) stamped more than ``days``
    days after its current order's date, with the whole days of delay."""
    versions = detail.select("line_id", "order_id", "modified_date").dropDuplicates(["line_id", "modified_date"])
    dated = orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date")
    joined = versions.join(dated, "order_id", "inner")
    late = joined.where(F.col("modified_date") > F.timestamp_add("DAY", F.lit(days), F.col("order_date")))
    return late.select(
        "line_id",
        "order_id",
        "order_date",
        "modified_date",
        F.timestamp_diff("DAY", F.col("order_date"), F.col("modified_date")).cast("int").alias("lag_days"),
    )


def line_corrections(detail: DataFrame) -> DataFrame:
    """Lines recorded in more than one version, with first and last quantity
    and total. Repeats collapse in a first aggregate (partially, before any
    shuffle), versions in a second."""
    versions = detail.groupBy("line_id", "modified_date").agg(
        F.first("order_id").alias("order_id"),
        F.first("quantity").alias("quantity"),
        F.first("line_total").alias("line_total"),
    )
    per_line = versions.groupBy("line_id").agg(
        F.count(F.lit(1)).cast("int").alias("version_count"),
        F.max_by("order_id", "modified_date").alias("order_id"),
        F.min_by("quantity", "modified_date").alias("first_quantity"),
        F.max_by("quantity", "modified_date").alias("last_quantity"),
        F.min_by("line_total", "modified_date").alias("first_line_total"),
        F.max_by("line_total", "modified_date").alias("last_line_total"),
    )
    return per_line.where(F.col("version_count") > 1).select(
        "line_id",
        "order_id",
        "version_count",
        "first_quantity",
        "last_quantity",
        "first_line_total",
        "last_line_total",
        (F.col("last_line_total") - F.col("first_line_total")).cast("decimal(26,6)").alias("total_change"),
    )


def price_history_anomalies(history: DataFrame) -> DataFrame:
    """Price periods that repeat, end before they start, overlap the next
    period or leave a gap of more than a day before it."""
    periods = history.groupBy("product_id", "start_date").agg(
        F.first("end_date").alias("end_date"), F.count(F.lit(1)).alias("_copies")
    )
    next_start = F.lead("start_date").over(Window.partitionBy("product_id").orderBy("start_date"))
    periods = periods.withColumn("_next", next_start)
    days_to_next = F.datediff(F.to_date(F.col("_next")), F.to_date(F.col("end_date")))
    has_next = F.col("_next").isNotNull()
    issue = F.struct
    issues = F.array(
        F.when(F.col("_copies") > 1, issue(F.lit("repeat").alias("issue"), F.lit(None).cast("int").alias("detail_days"))),
        F.when(
            F.col("end_date") < F.col("start_date"),
            issue(F.lit("inverted").alias("issue"), F.lit(None).cast("int").alias("detail_days")),
        ),
        F.when(
            has_next & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("_next"))),
            issue(F.lit("overlap").alias("issue"), days_to_next.alias("detail_days")),
        ),
        F.when(has_next & (days_to_next > 1), issue(F.lit("gap").alias("issue"), days_to_next.alias("detail_days"))),
    )
    found = periods.select("product_id", "start_date", F.explode(issues).alias("_i")).where(F.col("_i").isNotNull())
    return found.select("product_id", "start_date", "_i.issue", "_i.detail_days")


def list_price_at_sale(orders: DataFrame, lines: DataFrame, history: DataFrame) -> DataFrame:
    """Each dated current line's unit price against the list price in effect
    on its order date."""
    dated = orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date")
    sold = lines.select("line_id", "order_id", "product_id", "unit_price").join(dated, "order_id", "inner")
    priced = price_in_effect(sold, history)
    ratio = F.when(
        F.col("list_price").isNull() | (F.col("list_price") == 0), F.lit(None).cast("double")
    ).otherwise(F.col("unit_price").cast("double") / F.col("list_price").cast("double"))
    return priced.select("line_id", "order_id", "product_id", "unit_price", "list_price", ratio.alias("price_ratio"))


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table and column: rows, NULLs and distinct non-NULL values.

    Each column is counted by value on its own. Counting all distinct values of
    a table at once would copy every row for every column and keep the values
    of all columns in memory together."""
    profiles = []
    for name, df in tables.items():
        for col in df.columns:
            values = df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
            profiles.append(
                values.agg(
                    F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
                    F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
                    F.count("value").alias("distinct_count"),
                ).select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"), "row_count", "null_count", "distinct_count")
            )
    return reduce(DataFrame.unionByName, profiles)


def duplicate_rows_report(feeds: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Per feed: rows, distinct rows, repeats, distinct keys and superseded
    versions. Repeats collapse first (partially, before the shuffle), then
    versions per key, then one global sum."""
    reports = []
    for name, (df, keys) in feeds.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = copies.groupBy(*keys).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
        total = per_key.agg(
            F.sum("_rows").alias("row_count"),
            F.sum("_distinct").alias("distinct_rows"),
            F.count(F.lit(1)).alias("key_count"),
        )
        reports.append(
            total.select(
                F.lit(name).alias("table_name"),
                F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                F.coalesce("distinct_rows", F.lit(0)).cast("bigint").alias("distinct_rows"),
                (F.coalesce("row_count", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0))).cast("bigint").alias("repeat_rows"),
                F.col("key_count").cast("bigint").alias("key_count"),
                (F.coalesce("distinct_rows", F.lit(0)) - F.col("key_count")).cast("bigint").alias("superseded_rows"),
            )
        )
    result = reports[0]
    for r in reports[1:]:
        result = result.unionByName(r)
    return result


QUARANTINE_REASONS = (
    "unknown_order",
    "unknown_product",
    "unknown_offer",
    "bad_quantity",
    "bad_discount",
    "bad_total",
)


def flag_untrusted_lines(lines: DataFrame, orders: DataFrame, product: DataFrame, offer: DataFrame) -> DataFrame:
    """Current lines with ``reasons``: the codes of every failed check, in a
    fixed order (empty when the line passes). Known-key sets are joined as
    distinct keys, so a repeated key never multiplies lines."""
    order_ids = orders.select("order_id").distinct().withColumn("_has_order", F.lit(True))
    product_ids = product.select("product_id").distinct().withColumn("_has_product", F.lit(True))
    offer_ids = checked_lookup(offer, "offer_id", {}, "offer").withColumn("_has_offer", F.lit(True))
    joined = (
        lines.join(order_ids, "order_id", "left")
        .join(product_ids, "product_id", "left")
        .join(offer_ids, "offer_id", "left")
    )
    checks = [
        ("unknown_order", F.col("_has_order").isNull()),
        ("unknown_product", F.col("_has_product").isNull()),
        ("unknown_offer", F.col("_has_offer").isNull()),
        ("bad_quantity", F.col("quantity") <= 0),
        ("bad_discount", (F.col("discount") < 0) | (F.col("discount") >= 1)),
        ("bad_total", line_residual(0) != 0),
    ]
    codes = F.array(*[F.when(cond, F.lit(code)) for code, cond in checks])
    return joined.withColumn("reasons", F.filter(codes, lambda c: c.isNotNull())).drop(
        "_has_order", "_has_product", "_has_offer"
    )


def rejected_lines(flagged: DataFrame) -> DataFrame:
    """Flagged lines that fail at least one check, with the reasons."""
    return flagged.where(F.size("reasons") > 0).select(
        "line_id", "order_id", "product_id", "offer_id", "quantity", "line_total", "reasons"
    )


def accepted_lines(flagged: DataFrame) -> DataFrame:
    """Flagged lines that pass every check."""
    return flagged.where(F.size("reasons") == 0).drop("reasons")


def offer_terms_audit(orders: DataFrame, lines: DataFrame, offer: DataFrame) -> DataFrame:
    """Lines on a known offer that break its quantity limits, its dates or its
    discount, each with the terms that it breaks. ``lines`` are repaired ones.

    Both end days belong to an offer. An unknown order date breaks nothing."""
    terms = {"_pct": "discount_pct", "_from": "start_date", "_to": "end_date", "_min": "min_qty", "_max": "max_qty"}
    known = checked_lookup(offer, "offer_id", terms, "offer")
    day = F.col("order_date")
    dated = orders.select("order_id", F.to_date("order_date").alias("order_date"))
    checks = {
        "quantity": (F.col("quantity") < F.col("_min")) | F.coalesce(F.col("quantity") > F.col("_max"), F.lit(False)),
        "date": (day < F.to_date("_from")) | (day > F.to_date("_to")),
        "discount": F.round("discount", 4) != F.round("_pct", 4),
    }
    broken = F.filter(F.array(*(F.when(broken, F.lit(name)) for name, broken in checks.items())), lambda term: term.isNotNull())
    return (
        lines.join(known, "offer_id").join(dated, "order_id", "left")
        .select("line_id", "order_id", "order_date", "offer_id", "quantity", "discount", broken.alias("broken_terms"))
        .where(F.size("broken_terms") > 0)
    )
