"""One entry point per job: ``job(spark, base_path) -> DataFrame``.

``base_path`` is the folder holding the raw tables as ``<name>.parquet``.
Each job reads what it needs, builds its plan and returns the lazy result;
jobs that publish a view register it in the session, and jobs that write
tables put them below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import history
from salesmart.operators.versions import latest_rows
from salesmart.plans import analytics, margins, marts, quality, refresh, reports, restated
from salesmart.session import new_run_folder
from salesmart.sources.scratch import written
from salesmart.sources.tables import SourceTables


def _tables(spark: SparkSession, base: str) -> SourceTables:
    return SourceTables(spark, base)


# ------------------------------------------------------------ building blocks


def load_current_lines(t: SourceTables) -> DataFrame:
    return marts.current_order_lines(t.order_detail)


def load_current_orders(t: SourceTables) -> DataFrame:
    return marts.current_orders(t.order_header)


def load_sales_fact(t: SourceTables, repaired: bool = True) -> DataFrame:
    lines = load_current_lines(t)
    if repaired:
        lines = marts.repair_offers(lines)
    return marts.sales_fact(load_current_orders(t), lines, t.territory, t.offer)


def load_fact_lines(t: SourceTables) -> DataFrame:
    lines = marts.repair_offers(load_current_lines(t))
    return marts.fact_lines(load_current_orders(t), lines, t.territory, t.offer)


def load_product_dim(t: SourceTables) -> DataFrame:
    return marts.product_dim(t.product, t.subcategory, t.category)


def load_clean_product_dim(t: SourceTables) -> DataFrame:
    return marts.clean_product_dim(load_product_dim(t))


def load_costed_lines(t: SourceTables, with_freight: bool = True, with_line_id: bool = True) -> DataFrame:
    """Costed fact lines. An order's freight shares need its sums and its lines,
    which would bring the whole feed up to date twice, so the lines are written
    first, without what later steps don't read. Jobs that don't read the freight
    can do without: Spark drops the sums and all unread columns from their
    plans, and nothing is written."""
    dim = load_clean_product_dim(t)
    if not with_freight:
        lines = marts.product_lines(marts.repair_offers(load_current_lines(t)), dim)
        return marts.costed_product_lines(lines, load_current_orders(t), t.territory, t.offer)
    current = latest_rows(t.order_detail.select(*marts.PROFIT_LINE_COLUMNS, "modified_date"), "line_id")
    lines = marts.product_lines(marts.repair_offers(current), dim)
    sold = written(lines if with_line_id else lines.drop("line_id"), "product-lines", compression="zstd")
    orders = latest_rows(t.order_header.select(*marts.ORDER_AMOUNT_COLUMNS, "modified_date"), "order_id")
    return marts.costed_product_lines(sold, orders, t.territory, t.offer)


def load_line_profit(t: SourceTables, with_freight: bool = True) -> DataFrame:
    return marts.line_profit_view(load_costed_lines(t, with_freight, with_line_id=False))


# ----------------------------------------------------------------- mart jobs


def current_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Current version of every order line, stored as ``current_order_lines``."""
    return refresh.stored(spark, load_current_lines(_tables(spark, base)), "current_order_lines")


def current_orders(spark: SparkSession, base: str) -> DataFrame:
    """Current version of every order header, stored as ``current_orders``."""
    return refresh.stored(spark, load_current_orders(_tables(spark, base)), "current_orders")


def repair_offers(spark: SparkSession, base: str) -> DataFrame:
    """Current lines with small-volume offer tags corrected to full price,
    stored as a new version of ``repaired_order_lines``."""
    return refresh.stored(spark, marts.repair_offers(load_current_lines(_tables(spark, base))), "repaired_order_lines")


def sales_fact(spark: SparkSession, base: str) -> DataFrame:
    """Load table ``sales_fact`` from repaired current lines."""
    return refresh.store_sales_fact(spark, _tables(spark, base))


def product_dim(spark: SparkSession, base: str) -> DataFrame:
    """Load table ``product_dim``, before cleaning."""
    return refresh.stored(spark, load_product_dim(_tables(spark, base)), "product_dim")


def clean_product_dim(spark: SparkSession, base: str) -> DataFrame:
    """Load table ``product_dim`` with the cleaned rows."""
    return refresh.stored(spark, load_clean_product_dim(_tables(spark, base)), "product_dim")


def normalize_weight(spark: SparkSession, base: str) -> DataFrame:
    """The product dimension with weights in pounds."""
    return marts.normalize_weight(load_product_dim(_tables(spark, base)))


def impute_category(spark: SparkSession, base: str) -> DataFrame:
    """The product dimension with uncategorised seats filed under Saddles."""
    return marts.impute_category(load_product_dim(_tables(spark, base)))


def line_profit(spark: SparkSession, base: str) -> DataFrame:
    """The line-profit view, published as temp view ``line_profit``."""
    df = load_line_profit(_tables(spark, base))
    df.createOrReplaceTempView("line_profit")
    return df


def order_drilldown(spark: SparkSession, base: str, order_id: int = marts.DEFAULT_DRILLDOWN_ORDER) -> DataFrame:
    """The line-profit rows of one order."""
    t = _tables(spark, base)
    orders = marts.current_orders(t.order_header.where(F.col("order_id") == order_id))
    lines = marts.repair_offers(marts.lines_of_order(t.order_detail, order_id))
    fact = marts.fact_lines(orders, lines, t.territory, t.offer)
    return marts.order_drilldown(marts.line_profit(fact, load_clean_product_dim(t)), order_id)


def allocate_freight(spark: SparkSession, base: str) -> DataFrame:
    """Each costed line's share of its order's freight."""
    return load_costed_lines(_tables(spark, base)).select("order_id", "line_id", "line_freight")


def allocate_tax(spark: SparkSession, base: str) -> DataFrame:
    """Each costed line's share of its order's tax."""
    return load_costed_lines(_tables(spark, base), with_freight=False).select("order_id", "line_id", "line_tax")


def exact_tax_shares(spark: SparkSession, base: str) -> DataFrame:
    """Each order's tax split over its lines without loss."""
    t = _tables(spark, base)
    return marts.exact_tax_shares(load_current_orders(t), load_current_lines(t))


def order_weight_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per order, the two weight sums that drive freight allocation."""
    from salesmart.operators.allocation import order_weight_totals as totals

    t = _tables(spark, base)
    products = load_clean_product_dim(t).select("product_id", "weight")
    joined = load_fact_lines(t).join(products, "product_id", "inner")
    return totals(joined)


def offer_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Reload ``sales_fact`` from repaired lines and list its quantity, offer and discount combinations."""
    return marts.offer_matrix(sales_fact(spark, base))


def price_ranges(spark: SparkSession, base: str) -> DataFrame:
    """One date range per product and price, published as view ``price_ranges``."""
    df = history.price_ranges(_tables(spark, base).price_history)
    df.createOrReplaceTempView("price_ranges")
    return df


def price_rank(spark: SparkSession, base: str) -> DataFrame:
    """Every price period with the rank of its price within the product."""
    return history.price_rank(_tables(spark, base).price_history)


def price_periods(spark: SparkSession, base: str) -> DataFrame:
    """Runs of consecutive periods with an unchanged price."""
    return history.price_periods(_tables(spark, base).price_history)


# --------------------------------------------------------- audits and quality


def audit_line_totals(spark: SparkSession, base: str, digits: int = 0) -> DataFrame:
    """Distinct rounded residuals of the fact's line totals."""
    return quality.audit_line_totals(load_sales_fact(_tables(spark, base)), digits)


def volume_offer_lines(spark: SparkSession, base: str) -> DataFrame:
    """Fact lines on volume offers, loaded before the repair, by quantity."""
    return quality.volume_offer_lines(load_sales_fact(_tables(spark, base), repaired=False))


def small_volume_discounts(spark: SparkSession, base: str) -> DataFrame:
    """Discounts given on wrongly tagged small-volume lines."""
    return quality.small_volume_discounts(load_current_lines(_tables(spark, base)))


def small_volume_source_lines(spark: SparkSession, base: str) -> DataFrame:
    """Current lines the offer repair will change."""
    return quality.small_volume_source_lines(load_current_lines(_tables(spark, base)))


def preview_offer_repair(spark: SparkSession, base: str) -> DataFrame:
    """Offer ids before and after the repair, nothing written."""
    return quality.preview_offer_repair(load_current_lines(_tables(spark, base)))


def preview_weight_normalization(spark: SparkSession, base: str) -> DataFrame:
    """Weights before and after normalisation, nothing written."""
    return quality.preview_weight_normalization(load_product_dim(_tables(spark, base)))


def preview_seat_imputation(spark: SparkSession, base: str) -> DataFrame:
    """Rows the seat rule would recategorise, nothing written."""
    return quality.preview_seat_imputation(load_product_dim(_tables(spark, base)))


def weight_unit_values(spark: SparkSession, base: str) -> DataFrame:
    """Weight units of costed products as stored."""
    return quality.weight_unit_values(_tables(spark, base).product)


def incomplete_products(spark: SparkSession, base: str) -> DataFrame:
    """Dimension rows missing a category or subcategory name."""
    return quality.incomplete_products(load_product_dim(_tables(spark, base)))


def seat_products(spark: SparkSession, base: str) -> DataFrame:
    """Dimension rows whose name mentions a seat."""
    return quality.seat_products(load_product_dim(_tables(spark, base)))


def products_between_ids(spark: SparkSession, base: str, lo: int = 513, hi: int = 523) -> DataFrame:
    """Raw products strictly between two ids."""
    return quality.products_between_ids(_tables(spark, base).product, lo, hi)


def season_of_order(spark: SparkSession, base: str) -> DataFrame:
    """Season and weekday of every current order."""
    return quality.season_of_order(load_current_orders(_tables(spark, base)))


def orders_without_lines(spark: SparkSession, base: str) -> DataFrame:
    """Current orders without current lines."""
    t = _tables(spark, base)
    return quality.orders_without_lines(load_current_orders(t), load_current_lines(t))


def unknown_territory_orders(spark: SparkSession, base: str) -> DataFrame:
    """Orders per territory id that names no territory."""
    t = _tables(spark, base)
    return quality.unknown_territory_orders(load_current_orders(t), t.territory)


def header_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose stored totals disagree with each other or their lines."""
    t = _tables(spark, base)
    return quality.header_reconciliation(load_current_orders(t), load_current_lines(t))


def late_arriving_lines(spark: SparkSession, base: str, days: int = quality.LATE_AFTER_DAYS) -> DataFrame:
    """Line versions recorded long after the order date."""
    t = _tables(spark, base)
    return quality.late_arriving_lines(t.order_detail, load_current_orders(t), days)


def line_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Lines recorded in more than one version."""
    return quality.line_corrections(_tables(spark, base).order_detail)


def price_history_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Overlapping, gapped, inverted and repeated price periods."""
    return quality.price_history_anomalies(_tables(spark, base).price_history)


def list_price_at_sale(spark: SparkSession, base: str) -> DataFrame:
    """Unit price of each dated current line against the list price then."""
    t = _tables(spark, base)
    return quality.list_price_at_sale(load_current_orders(t), load_current_lines(t), t.price_history)


def null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows, NULLs and distinct values per column of every raw table."""
    t = _tables(spark, base)
    names = ["order_header", "order_detail", "product", "price_history", "territory", "offer", "subcategory", "category"]
    return quality.null_profile({n: t.table(n) for n in names})


def duplicate_rows_report(spark: SparkSession, base: str) -> DataFrame:
    """Repeated rows and superseded versions in each raw feed."""
    t = _tables(spark, base)
    return quality.duplicate_rows_report(
        {
            "order_header": (t.order_header, ["order_id"]),
            "order_detail": (t.order_detail, ["line_id"]),
            "price_history": (t.price_history, ["product_id", "start_date"]),
        }
    )


def quarantine_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Current lines failing a check, with the reasons; both they and the
    remaining lines are stored."""
    return refresh.split_order_lines(spark, _tables(spark, base))[0]


def offer_terms_audit(spark: SparkSession, base: str) -> DataFrame:
    """Repaired lines that break the terms of their offer."""
    t = _tables(spark, base)
    return quality.offer_terms_audit(load_current_orders(t), marts.repair_offers(load_current_lines(t)), t.offer)


def trusted_sales_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the fact from the lines that pass the quarantine checks."""
    return refresh.trusted_sales_load(spark, _tables(spark, base))


# -------------------------------------------------------------------- reports


def sales_by_discount(spark: SparkSession, base: str) -> DataFrame:
    """Discounted against undiscounted sales."""
    return reports.sales_by_discount(load_line_profit(_tables(spark, base)))


def sales_by_territory(spark: SparkSession, base: str) -> DataFrame:
    """Sales and profit per territory."""
    return reports.sales_by_territory(load_line_profit(_tables(spark, base)))


def fulfilment_lag(spark: SparkSession, base: str, late_after_days: int = reports.LATE_SHIP_DAYS) -> DataFrame:
    """Days from order to shipment per territory and month."""
    t = _tables(spark, base)
    return reports.fulfilment_lag(load_current_orders(t), t.territory, late_after_days)


def online_vs_store_sales(spark: SparkSession, base: str) -> DataFrame:
    """Online against offline sales per territory and season."""
    t = _tables(spark, base)
    return reports.online_vs_store_sales(load_line_profit(t), load_current_orders(t))


def order_status_summary(spark: SparkSession, base: str) -> DataFrame:
    """Orders, amounts due and days to ship per status and month."""
    return reports.order_status_summary(load_current_orders(_tables(spark, base)))


def customer_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Repeat ordering by month of the customer's first order."""
    return reports.customer_cohorts(load_current_orders(_tables(spark, base)))


def price_change_impact(
    spark: SparkSession, base: str, window_days: int = reports.PRICE_CHANGE_WINDOW_DAYS
) -> DataFrame:
    """Units sold before and after each list-price change."""
    t = _tables(spark, base)
    return reports.price_change_impact(load_current_lines(t), load_current_orders(t), t.price_history, window_days)


def product_affinity(spark: SparkSession, base: str) -> DataFrame:
    """Units of each product per territory and season against the expected ones."""
    t = _tables(spark, base)
    return reports.product_affinity(load_current_orders(t), load_current_lines(t), t.territory)


def product_margin_trend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly margin per product and run of unchanged list price."""
    t = _tables(spark, base)
    return margins.product_margin_trend(load_current_orders(t), load_current_lines(t), t.price_history, t.cost_history)


def profit_bridge(spark: SparkSession, base: str) -> DataFrame:
    """Change of gross profit per category and year, by cause."""
    t = _tables(spark, base)
    categories = marts.impute_category(marts.resolved_products(t.product, t.subcategory, t.category))
    return margins.profit_bridge(load_current_orders(t), load_current_lines(t), categories, t.cost_history)


def top_products(spark: SparkSession, base: str, k: int = reports.TOP_K) -> DataFrame:
    """Best-selling products per territory and season."""
    return reports.top_products(load_line_profit(_tables(spark, base), with_freight=False), k)


def season_category_sales(spark: SparkSession, base: str) -> DataFrame:
    """Revenue by category and season."""
    return reports.season_category_sales(load_line_profit(_tables(spark, base), with_freight=False))


def monthly_sales_cube(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue and profit cube over territory and category."""
    return reports.monthly_sales_cube(load_line_profit(_tables(spark, base)))


def daily_revenue_running(spark: SparkSession, base: str) -> DataFrame:
    """Daily revenue per territory with its running total."""
    return reports.daily_revenue_running(load_sales_fact(_tables(spark, base)))


def monthly_growth(spark: SparkSession, base: str) -> DataFrame:
    """Month-over-month and year-over-year growth per territory."""
    return reports.monthly_growth(load_sales_fact(_tables(spark, base)))


def margin_by_subcategory(spark: SparkSession, base: str) -> DataFrame:
    """Profitability per category and subcategory."""
    return reports.margin_by_subcategory(load_line_profit(_tables(spark, base)))


def sales_by_weekday(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and orders per weekday and season."""
    return reports.sales_by_weekday(load_line_profit(_tables(spark, base)))


def offer_performance(spark: SparkSession, base: str) -> DataFrame:
    """Lines, units, revenue and discount given per offer."""
    return reports.offer_performance(load_sales_fact(_tables(spark, base)))


def hot_product_daily(spark: SparkSession, base: str, product_id: int = reports.HOT_PRODUCT) -> DataFrame:
    """Daily sales of the best seller per territory."""
    t = _tables(spark, base)
    return reports.hot_product_daily(load_current_orders(t), load_current_lines(t), t.territory, product_id)


def discount_uplift_test(spark: SparkSession, base: str) -> DataFrame:
    """t statistic of discounted against undiscounted units per subcategory."""
    return reports.discount_uplift_test(load_line_profit(_tables(spark, base), with_freight=False))


def freight_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Stored against allocated freight per order."""
    return reports.freight_reconciliation(load_costed_lines(_tables(spark, base)))


def tax_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Stored against allocated tax per order, and lines dropped."""
    t = _tables(spark, base)
    return reports.tax_reconciliation(load_fact_lines(t), load_clean_product_dim(t))


# ------------------------------------------------------------- writing loads


def refresh_table(spark: SparkSession, base: str, name: str = "sales_fact") -> DataFrame:
    """Rebuild derived table ``name`` (sales_fact or product_dim) and publish it."""
    return refresh.refresh_table(spark, _tables(spark, base), name)


def nightly_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The full load; returns the row count of each published table and view."""
    return refresh.nightly_refresh(spark, _tables(spark, base))


def publish_reporting_views(spark: SparkSession, base: str) -> DataFrame:
    """Load the tables, publish line_profit and price_ranges as lasting views,
    and describe what another session finds in them."""
    t = _tables(spark, base)
    refresh.load_reporting_tables(spark, t)
    refresh.publish_views(spark, t)
    return refresh.describe_views(spark)


def sales_fact_history(spark: SparkSession, base: str) -> DataFrame:
    """Every past state of the fact, stored as ``sales_fact_history``."""
    t = _tables(spark, base)
    history = restated.sales_fact_history(t.order_header, t.order_detail, t.territory, t.offer)
    return refresh.stored(spark, history, "sales_fact_history")


def revenue_restatement(spark: SparkSession, base: str, close_days: int = restated.DEFAULT_CLOSE_DAYS) -> DataFrame:
    """Revenue of each month when its books closed and now."""
    t = _tables(spark, base)
    return restated.revenue_restatement(t.order_header, t.order_detail, close_days)


def export_line_profit_csv(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write line_profit as a CSV extract; returns the rows read back from it."""
    target = path or new_run_folder(spark, "line_profit_csv")
    return refresh.export_line_profit_csv(spark, load_line_profit(_tables(spark, base)), target)


def partitioned_line_profit(spark: SparkSession, base: str, path: str | None = None, months=None) -> DataFrame:
    """Store line_profit partitioned by order month; returns the stored rows."""
    target = path or new_run_folder(spark, "line_profit_by_month")
    return refresh.write_partitioned_line_profit(spark, load_line_profit(_tables(spark, base)), target, months)


def upsert_sales_fact(spark: SparkSession, base: str, since=refresh.DEFAULT_SINCE) -> DataFrame:
    """Load the fact as of ``since`` and merge the later changes into it."""
    return refresh.upsert_sales_fact(spark, _tables(spark, base), since, root=new_run_folder(spark, "upsert"))


def incremental_price_ranges(spark: SparkSession, base: str, since=refresh.DEFAULT_SINCE) -> DataFrame:
    """Build price ranges as of ``since`` and refresh the products changed later."""
    return refresh.incremental_price_ranges(spark, _tables(spark, base), since, root=new_run_folder(spark, "ranges"))


# ------------------------------------------------------------------ analytics


def approx_customers_by_territory(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct customers per territory and month."""
    t = _tables(spark, base)
    return analytics.approx_customers_by_territory(load_current_orders(t), t.territory)


def approx_line_total_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate line-total quantiles per category."""
    return analytics.approx_line_total_quantiles(load_line_profit(_tables(spark, base), with_freight=False))


def approx_top_products(spark: SparkSession, base: str, k: int = analytics.TOP_K) -> DataFrame:
    """Best sellers by units from a bounded-memory summary."""
    return analytics.approx_top_products(load_current_lines(_tables(spark, base)), k)


def frequent_product_pairs(spark: SparkSession, base: str, min_orders: int | None = None) -> DataFrame:
    """Products often bought in the same order."""
    return analytics.frequent_product_pairs(load_current_lines(_tables(spark, base)), min_orders)


def basket_rules_mining(spark: SparkSession, base: str) -> DataFrame:
    """Association rules between product sets bought together."""
    return analytics.basket_rules_mining(load_current_lines(_tables(spark, base)))


def co_purchase_groups(spark: SparkSession, base: str, min_orders: int = analytics.GROUP_MIN_ORDERS) -> DataFrame:
    """Connected groups of products bought together repeatedly."""
    return analytics.co_purchase_groups(load_current_lines(_tables(spark, base)), min_orders)


def discount_effect_model(spark: SparkSession, base: str) -> DataFrame:
    """Poisson model of units per line against discount and controls."""
    return analytics.discount_effect_model(load_line_profit(_tables(spark, base), with_freight=False))


def demand_forecast(spark: SparkSession, base: str, horizon: int = analytics.FORECAST_HORIZON) -> DataFrame:
    """Monthly unit forecasts per category and territory."""
    t = _tables(spark, base)
    products = marts.impute_category(marts.resolved_products(t.product, t.subcategory, t.category))
    monthly = analytics.monthly_units(load_current_lines(t), load_current_orders(t), t.territory, products)
    return analytics.demand_forecast(monthly, horizon)


def product_segments(spark: SparkSession, base: str, k: int = analytics.SEGMENTS) -> DataFrame:
    """K-means product segments by price, margin, discounting and seasonality."""
    t = _tables(spark, base)
    features = analytics.product_features(load_current_lines(t), load_current_orders(t), t.product)
    return analytics.product_segments(features, k)
