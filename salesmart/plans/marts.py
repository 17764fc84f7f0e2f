"""The sales mart: current feeds, offer repair, fact, product dimension and the
line-profit view.

Data flow::

    order_detail --current--> repair_offers --+
    order_header --current------------------- +--> sales_fact ------------+
    territory, offer (checked lookups) -------+                            +--> line_profit
    product, subcategory, category --> product_dim --> clean_product_dim --+
    price_history --> price_ranges

Every function maps DataFrames to a lazy DataFrame; nothing is computed until
a job writes or collects the result. Lookup tables are checked for repeated
keys inside the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import (
    as_money,
    contains_ignore_case,
    csv_safe_name,
    discount_flag,
    normalized_unit,
    round_money,
    season_of_year,
    weekday_name,
)
from salesmart.operators.allocation import TOTALS, freight_share, tax_share, with_freight_share, with_order_totals
from salesmart.operators.lookups import enrich
from salesmart.operators.versions import latest_per_key
from salesmart.sources.schemas import LINE_PROFIT, PRODUCT_DIM, SALES_FACT

# The volume offer for 11 to 14 units, the quantity below which it cannot
# apply, and the full-price offer that such lines really had.
SMALL_VOLUME_OFFER = 2
SMALL_VOLUME_MIN_QTY = 11
FULL_PRICE_OFFER = 1

# Grams per pound as the source system converts them.
GRAMS_PER_POUND = 454

# Uncategorised products whose name mentions a seat are filed here.
SEAT_FRAGMENT = "seat"
SEAT_CATEGORY_ID = 2
SEAT_SUBCATEGORY_ID = 15
SEAT_CATEGORY_NAME = "Components"
SEAT_SUBCATEGORY_NAME = "Saddles"

# The order the drill-down shows unless told otherwise.
DEFAULT_DRILLDOWN_ORDER = 46688

FACT_ORDER_COLUMNS = [
    "order_id",
    "order_date",
    "season",
    "order_subtotal",
    "order_tax",
    "order_freight",
    "order_total_due",
    "territory_id",
    "territory_name",
]
FACT_LINE_COLUMNS = [
    "line_id",
    "quantity",
    "product_id",
    "offer_id",
    "offer_description",
    "unit_price",
    "discount",
    "discount_flag",
    "line_total",
]

# The columns of an order line that the line-profit view is made from.
PROFIT_LINE_COLUMNS = ["order_id", "line_id", "quantity", "product_id", "offer_id", "discount", "line_total"]
# The columns of an order that its fact rows are made from.
ORDER_AMOUNT_COLUMNS = ["order_id", "order_date", "subtotal", "tax", "freight", "total_due", "territory_id"]


# ---------------------------------------------------------------- current feeds


def current_order_lines(order_detail: DataFrame) -> DataFrame:
    """Per line_id, the order_detail row with the latest modified_date."""
    return latest_per_key(order_detail, "line_id")


def current_orders(order_header: DataFrame) -> DataFrame:
    """Per order_id, the order_header row with the latest modified_date."""
    return latest_per_key(order_header, "order_id")


def small_volume_mistag(
    offer_id: str = "offer_id",
    quantity: str = "quantity",
    offer: int = SMALL_VOLUME_OFFER,
    min_qty: int = SMALL_VOLUME_MIN_QTY,
) -> "F.Column":
    """Lines tagged with the small volume offer but ordering too few units."""
    return (F.col(offer_id) == offer) & (F.col(quantity) < min_qty)


def repaired_offer_id(
    offer: int = SMALL_VOLUME_OFFER,
    min_qty: int = SMALL_VOLUME_MIN_QTY,
    fallback: int = FULL_PRICE_OFFER,
) -> "F.Column":
    """The offer id after the repair; other lines keep theirs."""
    return F.when(small_volume_mistag(offer=offer, min_qty=min_qty), F.lit(fallback)).otherwise(
        F.col("offer_id")
    )


def repair_offers(
    lines: DataFrame,
    offer: int = SMALL_VOLUME_OFFER,
    min_qty: int = SMALL_VOLUME_MIN_QTY,
    fallback: int = FULL_PRICE_OFFER,
) -> DataFrame:
    """Retag lines on the small volume offer with fewer than ``min_qty`` units
    as full price. Only offer_id changes; running it twice changes nothing."""
    return lines.withColumn("offer_id", repaired_offer_id(offer, min_qty, fallback))


# ------------------------------------------------------------------- sales fact


def fact_orders(orders: DataFrame, territory: DataFrame) -> DataFrame:
    """Order columns of the fact, with the territory name looked up."""
    return _with_order_names(order_amounts(orders), territory).select(*FACT_ORDER_COLUMNS)


def order_amounts(orders: DataFrame, *keep: str) -> DataFrame:
    """Order columns of the fact but for the season and the territory name."""
    return orders.select(
        "order_id",
        F.col("order_date").cast("date").alias("order_date"),
        F.col("subtotal").alias("order_subtotal"),
        F.col("tax").alias("order_tax"),
        F.col("freight").alias("order_freight"),
        F.col("total_due").alias("order_total_due"),
        "territory_id",
        *keep,
    )


def _with_order_names(orders: DataFrame, territory: DataFrame) -> DataFrame:
    named = enrich(orders, territory, "territory_id", {"territory_name": "name"}, "territory")
    return named.withColumn("season", season_of_year(F.col("order_date")))


def line_amounts(lines: DataFrame, *keep: str) -> DataFrame:
    """Line columns of the fact but for the discount flag and the offer description."""
    return lines.select(
        "order_id",
        "line_id",
        "quantity",
        "product_id",
        "offer_id",
        "unit_price",
        "discount",
        round_money(F.col("line_total")).alias("line_total"),
        *keep,
    )


def _with_line_names(lines: DataFrame, offer: DataFrame) -> DataFrame:
    named = enrich(lines, offer, "offer_id", {"offer_description": "description"}, "offer")
    return named.withColumn("discount_flag", discount_flag(F.col("discount")))


def fact_lines(orders: DataFrame, lines: DataFrame, territory: DataFrame, offer: DataFrame) -> DataFrame:
    """The fact rows that carry a line: current lines whose current order
    exists. An inner join, so adaptive execution may split a hot order. Names
    are looked up after it, so that they aren't moved with the lines."""
    joined = line_amounts(lines).join(order_amounts(orders), "order_id", "inner")
    return with_names(joined, territory, offer).select(*SALES_FACT.fieldNames())


def with_names(amounts: DataFrame, territory: DataFrame, offer: DataFrame) -> DataFrame:
    """Joined ``line_amounts`` and ``order_amounts`` with all that follows from them: season, flag and names."""
    return _with_order_names(_with_line_names(amounts, offer), territory)


def lineless_orders(orders: DataFrame, lines: DataFrame, territory: DataFrame) -> DataFrame:
    """Fact rows of orders without any line: the line columns are NULL, and
    the NULL discount gives discount flag 1."""
    with_lines = lines.select("order_id").distinct()
    return without_line_columns(fact_orders(orders, territory).join(with_lines, "order_id", "left_anti"))


def without_line_columns(orders: DataFrame) -> DataFrame:
    """Fact rows for ``orders`` (in the fact's order columns) with NULL line columns."""
    fills = {
        f.name: F.lit(None).cast(f.dataType)
        for f in SALES_FACT.fields
        if f.name in FACT_LINE_COLUMNS
    }
    fills["discount_flag"] = discount_flag(F.lit(None).cast("double"))
    return orders.select(
        *[fills[name].alias(name) if name in fills else F.col(name) for name in SALES_FACT.fieldNames()]
    )


def sales_fact(orders: DataFrame, lines: DataFrame, territory: DataFrame, offer: DataFrame) -> DataFrame:
    """Current orders left-joined to their (already repaired) current lines.

    Written as lines-inner-orders plus orders-without-lines rather than one
    left join: the inner join lets adaptive execution split the partitions of
    an order with very many lines, which it cannot do for the right side of a
    left join, and the anti join only needs the distinct order ids of lines.
    """
    return fact_lines(orders, lines, territory, offer).unionByName(lineless_orders(orders, lines, territory))


# ------------------------------------------------------------ product dimension


def product_dim(product: DataFrame, subcategory: DataFrame, category: DataFrame) -> DataFrame:
    """Products with a positive standard cost, names made CSV-safe, and their
    subcategory name, category id and category name looked up."""
    return resolved_products(product.where(F.col("standard_cost") > 0), subcategory, category)


def resolved_products(product: DataFrame, subcategory: DataFrame, category: DataFrame) -> DataFrame:
    """All given products in the columns of the dimension."""
    named = product.select(
        "product_id",
        csv_safe_name(F.col("name")).alias("product_name"),
        "standard_cost",
        "weight",
        "weight_unit",
        "subcategory_id",
    )
    with_sub = enrich(
        named,
        subcategory,
        "subcategory_id",
        {"subcategory_name": "name", "category_id": "category_id"},
        "subcategory",
    )
    with_cat = enrich(with_sub, category, "category_id", {"category_name": "name"}, "category")
    return with_cat.select(*PRODUCT_DIM.fieldNames())


def pound_weight(weight: str = "weight", unit: str = "weight_unit", grams_per_pound: int = GRAMS_PER_POUND):
    """The weight in pounds: NULL weight gives 0, grams are divided by
    ``grams_per_pound``, pounds are kept, any other or missing unit gives NULL."""
    code = normalized_unit(F.col(unit))
    return (
        F.when(F.col(weight).isNull(), F.lit(0.0))
        .when(code == "G", F.col(weight) / F.lit(grams_per_pound))
        .when(code == "LB", F.col(weight))
    )


def normalize_weight(dim: DataFrame, grams_per_pound: int = GRAMS_PER_POUND) -> DataFrame:
    """Express every weight in pounds and label every unit 'LB'. Not
    idempotent: a second pass turns the NULLs of unknown units into 0."""
    return dim.withColumns(
        {"weight": pound_weight(grams_per_pound=grams_per_pound), "weight_unit": F.lit("LB")}
    )


def seat_rule(fragment: str = SEAT_FRAGMENT) -> "F.Column":
    """Rows without a subcategory name whose product name mentions a seat."""
    return F.col("subcategory_name").isNull() & contains_ignore_case(F.col("product_name"), fragment)


def impute_category(
    dim: DataFrame,
    fragment: str = SEAT_FRAGMENT,
    category_id: int = SEAT_CATEGORY_ID,
    subcategory_id: int = SEAT_SUBCATEGORY_ID,
    category_name: str = SEAT_CATEGORY_NAME,
    subcategory_name: str = SEAT_SUBCATEGORY_NAME,
) -> DataFrame:
    """File uncategorised seats under the given category and subcategory. All
    four columns are assigned from the same (old) row, so the rule's own test
    of subcategory_name is not affected by the assignment."""
    rule = seat_rule(fragment)
    values = {
        "category_id": F.lit(category_id),
        "subcategory_id": F.lit(subcategory_id),
        "category_name": F.lit(category_name),
        "subcategory_name": F.lit(subcategory_name),
    }
    return dim.withColumns({c: F.when(rule, v).otherwise(F.col(c)) for c, v in values.items()})


def clean_product_dim(dim: DataFrame) -> DataFrame:
    """Weights in pounds, then uncategorised seats filed under Saddles."""
    return impute_category(normalize_weight(dim))


# ------------------------------------------------------------------ line profit


def costed_lines(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact lines joined to the cleaned dimension with freight, tax, cost, sale
    and profit, keeping the working columns (line_id, order amounts, weight).

    Lines of products missing from the dimension drop out before the freight
    shares are taken, so the remaining lines absorb all of the freight, while
    their tax share is still taken of the full order subtotal.

    Spark broadcasts the dimension while its estimated size is under the
    broadcast threshold; beyond it the join shuffles on product_id and
    adaptive execution splits the partitions of best-selling products. The
    per-order freight sums are a partial aggregate joined back, so a very
    large order is split the same way.
    """
    return _with_profit(with_freight_share(_with_product(fact, dim)))


def _with_product(lines: DataFrame, dim: DataFrame) -> DataFrame:
    products = dim.select(
        "product_id",
        "product_name",
        "standard_cost",
        "weight",
        "category_name",
        "subcategory_name",
    )
    return lines.where(F.col("product_id").isNotNull()).join(products, "product_id", "inner")


def _with_profit(lines: DataFrame) -> DataFrame:
    """Tax share, cost, sale and profit of lines that have their freight share."""
    total_sale = as_money(F.col("line_total") + F.col("line_freight") + F.col("line_tax"))
    return lines.withColumns(
        {
            "weekday": weekday_name(F.col("order_date")),
            "total_cost": as_money(F.col("standard_cost") * F.col("quantity")),
            "line_tax": tax_share(),
        }
    ).withColumns(
        {"total_sale": total_sale}
    ).withColumns(
        {"total_profit": as_money(F.col("total_sale") - F.col("total_cost"))}
    )


def product_lines(lines: DataFrame, dim: DataFrame) -> DataFrame:
    """Current (already repaired) lines of products in the dimension, with the product's columns."""
    amounts = lines.select(*PROFIT_LINE_COLUMNS).withColumn("line_total", round_money(F.col("line_total")))
    return _with_product(amounts, dim)


def costed_product_lines(sold: DataFrame, orders: DataFrame, territory: DataFrame, offer: DataFrame) -> DataFrame:
    """The rows of ``costed_lines`` from ``product_lines`` and current orders.

    The weight sums of an order join its header, so the lines are moved once to
    meet both, and names are looked up after that."""
    with_totals = with_order_totals(order_amounts(orders), sold)
    joined = sold.join(with_totals, "order_id", "inner")
    freight = joined.withColumn("line_freight", freight_share()).drop(*TOTALS)
    return _with_profit(with_names(freight, territory, offer))


def line_profit_view(costed: DataFrame) -> DataFrame:
    return costed.select(*LINE_PROFIT.fieldNames())


def line_profit(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Each costed fact line with its freight and tax shares, cost, total sale
    and profit. Identical rows are legitimate and kept."""
    return line_profit_view(costed_lines(fact, dim))


def order_drilldown(profit: DataFrame, order_id: int = DEFAULT_DRILLDOWN_ORDER) -> DataFrame:
    """The line_profit rows of one order."""
    return profit.where(F.col("order_id") == F.lit(order_id)).orderBy("order_id")


def lines_of_order(order_detail: DataFrame, order_id: int) -> DataFrame:
    """The current lines of one order. Only lines that some version filed under
    the order are brought up to date; one that has moved away drops out."""
    in_order = F.col("order_id") == F.lit(order_id)
    ever = order_detail.where(in_order).select("line_id").distinct()
    return current_order_lines(order_detail.join(ever, "line_id", "left_semi")).where(in_order)


def exact_tax_shares(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each line's part of its order's tax by its full share of the subtotal,
    rounded half away from zero to four decimals (0 if the subtotal is 0).

    Where the parts of an order don't add up to its tax, a row without line id
    carries the difference, so that the taxes of an order always balance. The
    division is between whole ten-thousandths, so nothing is rounded twice."""
    due = orders.select("order_id", "tax", "subtotal")
    sold = lines.select("order_id", "line_id", round_money(F.col("line_total")).alias("line_total")).join(due, "order_id")
    units = {c: (F.col(c) * 10000).cast("decimal(18,0)") for c in ("tax", "line_total", "subtotal")}
    part = F.expr("(2 * abs(tax * line_total) + abs(subtotal)) div (2 * abs(subtotal))")
    sign = F.expr("CAST(sign(tax) * sign(line_total) * sign(subtotal) AS INT)")
    share = F.when(F.col("subtotal") == 0, F.lit(0)).otherwise(part * sign)
    shares = sold.withColumns(units).select(
        "order_id", "line_id", (share.cast("decimal(20,0)") / 10000).cast("decimal(29,4)").alias("line_tax")
    )
    given = shares.groupBy("order_id").agg(F.sum("line_tax").alias("_given"))
    rest = due.join(given, "order_id", "left").select(
        "order_id",
        F.lit(None).cast("bigint").alias("line_id"),
        (F.col("tax") - F.coalesce("_given", F.lit(0))).cast("decimal(29,4)").alias("line_tax"),
    )
    return shares.unionByName(rest.where(F.col("line_tax") != 0))


def offer_matrix(fact: DataFrame) -> DataFrame:
    """Distinct quantity, offer, description and discount combinations of the
    fact, sorted by offer and then quantity (NULLs first)."""
    return (
        fact.select("quantity", "offer_id", "offer_description", "discount")
        .distinct()
        .orderBy(F.col("offer_id").asc_nulls_first(), F.col("quantity").asc_nulls_first())
    )
