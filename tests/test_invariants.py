"""Laws between queries: roll-ups agree, the fact keeps matched lines, layout does not change answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from revlake import runs
from revlake.operators import marts, model
from revlake.sources.tables import Tables
from conftest import rows_of


def test_monthly_category_mart_rolls_up_to_yearly(spark, data_root):
    base = f"{data_root}/odd"
    monthly = runs.sales_by_category_month(spark, base)
    rolled = {(r.year, r.category_name): (float(r.rev), r.n) for r in monthly.groupBy("year", "category_name")
              .agg(F.sum("total_revenue").alias("rev"), F.sum("order_line_count").alias("n")).collect()}
    yearly = {(r.year, r.category_name): (float(r.total_revenue), r.order_line_count)
              for r in runs.sales_by_category_year(spark, base).collect()}
    assert rolled == yearly


def test_fact_rows_equal_matched_lines(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    fact = model.sales_fact(t.order_line, t.order_header, t.product, t.subcategory, t.category)
    matched = t.order_line.join(t.order_header.select("order_id"), "order_id").count()
    assert fact.count() == matched


def test_uncategorised_plus_categorised_is_all_revenue(spark, data_root):
    base = f"{data_root}/odd"
    t = Tables(spark, base)
    fact = model.sales_fact(t.order_line, t.order_header, t.product, t.subcategory, t.category)
    total = {(r.y, r.m): float(r.v) for r in fact.groupBy(F.year("order_date").alias("y"),
                                                          F.month("order_date").alias("m"))
             .agg(F.sum("line_total").alias("v")).collect()}
    parts = {}
    for r in runs.uncategorised_sales(spark, base).collect():
        parts[(r.year, r.month)] = parts.get((r.year, r.month), 0.0) + float(r.revenue)
    for r in runs.sales_by_category_month(spark, base).collect():
        parts[(r.year, r.month)] = parts.get((r.year, r.month), 0.0) + float(r.total_revenue)
    assert parts.keys() == total.keys()
    assert all(abs(parts[k] - total[k]) < 1e-6 for k in total)


def test_answers_do_not_depend_on_partitioning(spark, data_root):
    base = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([sorted(rows_of(q(spark, base)), key=str) for q in
                            (runs.order_rank_in_year, runs.customer_rfm, runs.latest_per_key,
                             runs.top_customers_per_year)])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_executive_summary_matches_yearly_mart(spark, data_root):
    h = Tables(spark, f"{data_root}/odd").order_header
    yearly = marts.sales_by_year(h).collect()
    s = marts.executive_summary(h).first()
    assert abs(s.total_revenue - float(sum(r.total_revenue for r in yearly))) < 1e-6
    assert s.total_orders == sum(r.order_count for r in yearly)
    assert s.peak_year_customers == max(r.unique_customers for r in yearly)
