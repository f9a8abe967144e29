"""Each query against an independent DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from revlake import runs
from revlake.operators import marts, model, quality, sets, windows
from conftest import assert_matches_sql

CASES = [
    ("sales_fact", runs.sales_fact, model.SALES_FACT_SQL, False),
    ("order_lines_join", runs.order_lines_join, model.ORDER_LINES_JOIN_SQL, False),
    ("product_hierarchy", runs.product_hierarchy, model.PRODUCT_HIERARCHY_SQL, False),
    ("orders_with_customer", runs.orders_with_customer, model.ORDERS_WITH_CUSTOMER_SQL, False),
    ("broadcast_enrich", runs.broadcast_enrich, model.BROADCAST_ENRICH_SQL, False),
    ("sales_by_year", runs.sales_by_year, marts.SALES_BY_YEAR_SQL, True),
    ("sales_by_category_month", runs.sales_by_category_month, marts.SALES_BY_CATEGORY_MONTH_SQL, True),
    ("sales_by_category_year", runs.sales_by_category_year, marts.SALES_BY_CATEGORY_YEAR_SQL, True),
    ("category_year_orders", runs.category_year_orders, marts.CATEGORY_YEAR_ORDERS_SQL, True),
    ("category_year_all", runs.category_year_all, marts.CATEGORY_YEAR_ALL_SQL, False),
    ("monthly_revenue", runs.monthly_revenue, marts.MONTHLY_REVENUE_SQL, True),
    ("revenue_totals", runs.revenue_totals, marts.REVENUE_TOTALS_SQL, False),
    ("executive_summary", runs.executive_summary, marts.EXECUTIVE_SUMMARY_SQL, False),
    ("top_products", runs.top_products, marts.TOP_PRODUCTS_SQL, True),
    ("top_customers", runs.top_customers, marts.TOP_CUSTOMERS_SQL, True),
    ("limit_rows", runs.limit_rows, marts.LIMIT_ROWS_SQL, True),
    ("uncategorised_sales", runs.uncategorised_sales, marts.UNCATEGORISED_SALES_SQL, False),
    ("revenue_reconciliation", runs.revenue_reconciliation, marts.REVENUE_RECONCILIATION_SQL, False),
    ("order_rank_in_year", runs.order_rank_in_year, windows.ORDER_RANK_IN_YEAR_SQL, False),
    ("top_customers_per_year", runs.top_customers_per_year, windows.TOP_CUSTOMERS_PER_YEAR_SQL, False),
    ("month_over_month", runs.month_over_month, windows.MONTH_OVER_MONTH_SQL, True),
    ("category_month_over_month", runs.category_month_over_month, windows.CATEGORY_MONTH_OVER_MONTH_SQL, True),
    ("product_performance", runs.product_performance, windows.PRODUCT_PERFORMANCE_SQL, False),
    ("high_value_orders", runs.high_value_orders, sets.HIGH_VALUE_ORDERS_SQL, False),
    ("orders_since", runs.orders_since, sets.ORDERS_SINCE_SQL, False),
    ("distinct_rows", runs.distinct_rows, sets.DISTINCT_ROWS_SQL, False),
    ("union_all", runs.union_all, sets.UNION_ALL_SQL, False),
    ("latest_per_key", runs.latest_per_key, sets.LATEST_PER_KEY_SQL, False),
    ("incremental_load", runs.incremental_load, sets.INCREMENTAL_LOAD_SQL, False),
    ("refreshed_sales_by_year", runs.refreshed_sales_by_year, sets.REFRESHED_SALES_BY_YEAR_SQL, True),
    ("referential_integrity", runs.referential_integrity, quality.REFERENTIAL_INTEGRITY_SQL, False),
    ("sales_by_territory_year", runs.sales_by_territory_year, marts.SALES_BY_TERRITORY_YEAR_SQL, True),
    ("channel_month", runs.channel_month, marts.CHANNEL_MONTH_SQL, True),
    ("order_status_month", runs.order_status_month, marts.ORDER_STATUS_MONTH_SQL, True),
    ("validate_tables", runs.validate_tables, quality.VALIDATE_TABLES_SQL, False),
    ("product_margin", runs.product_margin, marts.PRODUCT_MARGIN_SQL, False),
    ("sales_by_person_year", runs.sales_by_person_year, marts.SALES_BY_PERSON_YEAR_SQL, True),
    ("customer_cohorts", runs.customer_cohorts, marts.CUSTOMER_COHORTS_SQL, True),
    ("category_channel_year", runs.category_channel_year, marts.CATEGORY_CHANNEL_YEAR_SQL, True),
    ("check_nulls", runs.check_nulls, quality.CHECK_NULLS_SQL, False),
    ("check_duplicates", runs.check_duplicates, quality.CHECK_DUPLICATES_SQL, False),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_root, dataset, name, query, sql, ordered):
    base = f"{data_root}/{dataset}"
    assert_matches_sql(query(spark, base), base, sql, ordered=ordered)
