"""Physical plans: pushdown, pruning, broadcast of checked dimensions, bounded top-k, distributed ranks."""

from __future__ import annotations

import pytest

from revlake import runs, session
from revlake.operators import quality
from revlake.plans import etl
from revlake.schema import SOURCE_TABLES
from revlake.sources.tables import Tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"


def test_filters_reach_the_scan(spark, base):
    assert "GreaterThan(total_due,10000" in plan_of(runs.high_value_orders(spark, base))
    assert "GreaterThanOrEqual(order_date,2025-01-01)" in plan_of(runs.orders_since(spark, base))


def test_fact_prunes_columns_and_broadcasts_the_dimension(spark, base):
    plan = plan_of(runs.sales_fact(spark, base))
    assert "BroadcastHashJoin" in plan
    line_scan = [ln for ln in plan.splitlines() if "order_line" in ln and "ReadSchema" in ln]
    assert line_scan and all("unit_price_discount" not in ln and "modified_at" not in ln for ln in line_scan)


def test_aggregates_are_partial_then_final(spark, base):
    plan = plan_of(runs.sales_by_category_month(spark, base))
    assert plan.count("HashAggregate") >= 2


def test_top_k_is_bounded(spark, base):
    assert "TakeOrderedAndProject" in plan_of(runs.top_products(spark, base))
    assert "TakeOrderedAndProject" in plan_of(runs.top_customers(spark, base))


def test_per_year_top_k_limits_before_the_shuffle(spark, base):
    plan = plan_of(runs.top_customers_per_year(spark, base))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_order_rank_uses_no_whole_year_window(spark, base):
    plan = plan_of(runs.order_rank_in_year(spark, base))
    assert "row_number" not in plan and "rank(" not in plan


def test_upsert_passes_untouched_rows_without_a_shuffle(spark, base):
    from revlake.operators import sets
    from revlake.sources.tables import Tables

    t = Tables(spark, base)
    plan = plan_of(sets.upsert_latest(t.order_header, t.order_header_changes, stored_unique=True))
    assert "LeftAnti" in plan and "BroadcastHashJoin" in plan


def test_published_marts_read_stored_sums_instead_of_joining_again(spark, base):
    for mart in etl.build_marts(Tables(spark, base).many(SOURCE_TABLES)).values():
        assert "Join" not in plan_of(mart) and "FileScan" not in plan_of(mart)


def test_row_counts_shuffle_no_whole_rows(spark, base):
    found = quality.validate_tables({"order_header": Tables(spark, base).order_header}, checks=["row_count"])
    assert "hashpartitioning" not in plan_of(found)


@pytest.mark.parametrize("query", ["category_year_orders", "category_year_all", "product_margin", "category_channel_year", "order_lines_join",
                                   "sql_over_views"])
def test_more_lines_make_more_join_tasks(spark, base, monkeypatch, query):
    before = sorted(map(str, getattr(runs, query)(spark, base).collect()))
    monkeypatch.setattr(session, "JOIN_TASK_ROWS", 500)
    many = getattr(runs, query)(spark, base)
    assert "REPARTITION_BY_NUM" in plan_of(many)
    assert sorted(map(str, many.collect())) == before
