"""Audit, quality and report jobs against their reference SQL."""

from __future__ import annotations

import pytest

from salesmart import jobs

QUALITY = [
    "audit_line_totals",
    "volume_offer_lines",
    "small_volume_discounts",
    "small_volume_source_lines",
    "preview_offer_repair",
    "preview_weight_normalization",
    "preview_seat_imputation",
    "weight_unit_values",
    "incomplete_products",
    "seat_products",
    "products_between_ids",
    "season_of_order",
    "orders_without_lines",
    "unknown_territory_orders",
    "header_reconciliation",
    "late_arriving_lines",
    "line_corrections",
    "price_history_anomalies",
    "list_price_at_sale",
    "null_profile",
    "duplicate_rows_report",
    "quarantine_order_lines",
    "trusted_sales_load",
]
REPORTS = [
    "sales_by_discount",
    "sales_by_territory",
    "top_products",
    "season_category_sales",
    "monthly_sales_cube",
    "daily_revenue_running",
    "monthly_growth",
    "margin_by_subcategory",
    "sales_by_weekday",
    "offer_performance",
    "hot_product_daily",
    "discount_uplift_test",
    "tax_reconciliation",
    "fulfilment_lag",
    "online_vs_store_sales",
    "customer_cohorts",
    "order_status_summary",
    "price_change_impact",
]
# Sums over freight shares inherit their tie tolerance, one unit of the fourth
# decimal per line at most.
FREIGHT_SUMS = {"sales_by_territory": 0.01, "freight_reconciliation": 0.01, "sales_by_discount": 0.01,
                "top_products": 0.0, "monthly_sales_cube": 0.01, "margin_by_subcategory": 0.01,
                "sales_by_weekday": 0.01, "online_vs_store_sales": 0.01}


def test_profile_does_not_copy_rows_for_every_column(spark, small_dir):
    plan = jobs.null_profile(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan
