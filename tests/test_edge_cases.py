"""Marts, joins and windows on the hand-checkable edge tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlake.operators import marts, model, quality, windows
from edge import edge_tables


@pytest.fixture(scope="module")
def t(spark):
    return edge_tables(spark)


@pytest.fixture(scope="module")
def fact(t):
    return model.sales_fact(t["order_line"], t["order_header"], t["product"], t["subcategory"], t["category"])


def test_sales_fact_keeps_matched_lines_only(fact):
    rows = fact.collect()
    assert len(rows) == 8
    assert sum(r.category_name is not None for r in rows) == 5
    assert len(fact.columns) == len(set(fact.columns))


def test_inner_joins(t):
    assert model.orders_with_customer(t["order_header"], t["customer_dim"]).count() == 4
    enriched = model.broadcast_enrich(t["order_line"], t["product"], t["subcategory"], t["category"])
    assert enriched.count() == 6
    assert enriched.where("order_id = 6").count() == 1


def test_sales_by_year(t):
    rows = [tuple(r) for r in marts.sales_by_year(t["order_header"]).collect()]
    assert [(y, float(rev), aov, n, c) for y, rev, aov, n, c in rows] == [
        (2020, 220.0, 110.0, 2, 2), (2021, 180.0, 60.0, 3, 2)]


def test_sales_by_category_month(fact):
    rows = [(r.year, r.month, r.category_name, float(r.total_revenue), r.order_line_count,
             r.avg_line_total, r.total_quantity) for r in marts.sales_by_category_month(fact).collect()]
    assert rows == [(2020, 12, "Garden", 70.0, 1, 70.0, 7), (2020, 12, "Tools", 70.0, 2, 35.0, 3),
                    (2021, 3, "Garden", 60.0, 1, 60.0, 6), (2021, 3, "Tools", 60.0, 1, 60.0, 3)]


def test_category_year_orders_counts_orders_once(fact):
    row = marts.category_year_orders(fact).where("category_name = 'Tools' AND year = 2020").first()
    assert row.order_count == 1


def test_category_year_all_keeps_null_category(t):
    dim = model.product_hierarchy(t["product"], t["subcategory"], t["category"])
    rows = {(r.category_name, r.year): float(r.total_revenue)
            for r in marts.category_year_all(t["order_line"], t["order_header"], dim).collect()}
    assert rows[(None, 2020)] == 10.0
    assert rows[(None, 2021)] == 5.0
    assert sum(rows.values()) == 40 + 30 + 10 + 70 + 5 + 60 + 60


def test_executive_summary_reports_both_formulas(t):
    r = marts.executive_summary(t["order_header"]).first()
    assert (r.total_revenue, r.total_orders) == (400.0, 5)
    assert (r.peak_year_customers, r.mean_yearly_order_value) == (2, 85.0)
    assert (r.unique_customers, r.avg_order_value) == (3, 80.0)


def test_executive_summary_on_empty_input(t):
    r = marts.executive_summary(t["order_header"].limit(0)).first()
    assert tuple(r) == (0.0, 0, 0, 0.0, 0, 0.0)


def test_top_products_merges_names_and_breaks_ties(fact):
    rows = marts.top_products(fact).collect()
    assert (rows[0].product_name, rows[0].category_name, float(rows[0].total_revenue),
            rows[0].total_quantity, rows[0].order_line_count, rows[0].avg_unit_price) == \
        ("Compost", "Garden", 130.0, 13, 2, 10.0)
    assert (rows[1].product_name, float(rows[1].total_revenue), rows[1].total_quantity,
            rows[1].order_line_count) == ("Hammer", 130.0, 6, 3)
    assert rows[1].avg_unit_price == pytest.approx(70 / 3)


def test_order_rank_in_year_breaks_ties_by_order_id(t):
    rows = windows.order_rank_in_year(t["order_header"]).where("year = 2020").orderBy("rank").collect()
    assert [(r.order_id, r.rank) for r in rows] == [(1, 1), (2, 2)]


def test_top_customers_per_year_shares_ranks(t):
    rows = windows.top_customers_per_year(t["order_header"]).where("year = 2020").collect()
    assert sorted((r.customer_id, r.rank) for r in rows) == [(7, 1), (8, 1)]


def test_month_over_month_skips_gaps_and_zero_divisors(t):
    rows = [(r.year, r.month, float(r.monthly_revenue), r.prev_month_revenue, r.mom_growth)
            for r in windows.month_over_month(t["order_header"]).collect()]
    assert rows[0] == (2020, 12, 220.0, None, None)
    assert rows[1][:3] == (2021, 1, 0.0) and rows[1][4] == -100.0
    assert rows[2][:3] == (2021, 3, 180.0) and float(rows[2][3]) == 0.0 and rows[2][4] is None


def test_uncategorised_reasons(t):
    f = model.sales_fact(t["order_line"], t["order_header"], t["product"], t["subcategory"], t["category"],
                         with_gap=True)
    rows = {(r.year, r.month, r.reason): float(r.revenue) for r in marts.uncategorised_sales(f).collect()}
    assert rows == {(2020, 12, "no_subcategory"): 10.0, (2021, 1, "unknown_category"): 5.0,
                    (2021, 3, "unknown_product"): 8.0}


def test_quality_findings_on_headers(t):
    found = {(r.check_name, r.column_name): (r.observed, r.status)
             for r in quality.table_findings("order_header", t["order_header"]).collect()}
    assert found[("nulls", "customer_id")] == (1, "warn")
    assert found[("negative", "total_due")] == (1, "warn")
    assert found[("row_count", None)] == (5, "ok")
    assert found[("duplicates", None)] == (0, "ok")


def test_duplicates_count_surplus_copies(spark):
    df = spark.createDataFrame([(1, "a")] * 3 + [(2, None), (2, None), (3, "c")], "k int, v string")
    found = {(r.check_name, r.column_name): r.observed for r in quality.table_findings("x", df).collect()}
    assert found[("duplicates", None)] == 3
    assert found[("nulls", "v")] == 2


def test_failing_severity_stops_after_findings(t):
    findings = quality.validate_tables({"order_header": t["order_header"]}, {"negative": "fail"})
    statuses = {r.check_name: r.status for r in findings.collect() if r.check_name == "negative"}
    assert statuses == {"negative": "fail"}
    with pytest.raises(quality.QualityCheckFailed):
        quality.raise_on_failures(findings)


def test_product_performance_shares_sum_to_one(fact):
    perf = windows.product_performance(fact)
    sums = perf.groupBy("category_name").agg(F.sum("revenue_share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-12 for r in sums)
    tools = {r.product_id: r.category_rank for r in perf.where("category_name = 'Tools'").collect()}
    assert tools == {100: 1, 101: 2}


def test_approx_unique_customers_within_bounds(spark, data_root):
    from revlake.sources.tables import Tables

    h = Tables(spark, f"{data_root}/sf0.01").order_header
    approx = {r.year: r.approx_unique_customers for r in marts.approx_unique_customers_by_year(h).collect()}
    exact = {r.year: r.unique_customers for r in marts.sales_by_year(h).collect()}
    assert approx.keys() == exact.keys()
    for y, n in exact.items():
        assert abs(approx[y] - n) <= max(1, 0.05 * n) if n < 20 else abs(approx[y] - n) <= 0.05 * n


def test_layout_helpers(spark, t):
    from revlake.operators import layout, sets

    h = t["order_header"]
    sizes = layout.partition_sizes(layout.repartition_by_key(h, 10, "customer_id")).collect()
    assert sum(r.rows for r in sizes) == h.count() and all(0 <= r.partition < 10 for r in sizes)
    assert layout.coalesce_partitions(h.repartition(6), 2).rdd.getNumPartitions() == 2
    with layout.cached(h.select("order_id")) as ids:
        assert ids.count() == 5 and ids.distinct().count() == 5
    ordered = sets.multi_key_sort(h, [("customer_id", "asc"), ("total_due", "desc")]).collect()
    assert ordered[0].customer_id is None and [r.order_id for r in ordered[1:3]] == [1, 3]
    parts = sets.with_date_parts(h).where("year = 2021 AND month = 3").count()
    assert parts == 2
    assert sets.prefix_filter(t["product"], "product_name", "Ham").count() == 2
    renamed = sets.project_columns(h, {"order_id": "id", "total_due": "amount"})
    assert renamed.columns == ["id", "amount"]


def test_conform_maps_a_source_onto_the_entity_schema(spark):
    from revlake.schema import CATEGORY, conform

    # A made-up source with extra columns, text ids and a different column order.
    src = spark.createDataFrame([("Bikes", "1", "2024-01-02 03:04:05", "x")],
                                "category_name string, category_id string, modified_at string, extra string")
    out = conform(src, CATEGORY)
    assert out.schema == CATEGORY
    row = out.first()
    assert (row.category_id, row.category_name) == (1, "Bikes")
    assert row.modified_at.isoformat() == "2024-01-02T03:04:05"


def test_cluster_settings_scale_with_input():
    from revlake.session import cluster_settings

    small = cluster_settings(10 * 1024 ** 3)
    large = cluster_settings(100 * 1024 ** 4)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
