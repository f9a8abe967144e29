"""Report formatting, HTML tables and pages, export bundles."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from revlake.operators import marts, model
from revlake.plans import reports
from revlake.sources import sinks
from edge import edge_tables

RUN = dt.datetime(2026, 1, 1, 12, 0, 0)


def test_cells_are_formatted_and_escaped(spark):
    # Made-up values that exercise each formatting rule.
    df = spark.createDataFrame(
        [(2021, D("1234.5"), D("-20"), 1234, "A&B <x>", None, 2.345)],
        "Year int, total_revenue decimal(19,4), unit_price decimal(19,4), order_count bigint, "
        "name string, note string, avg_order_value double")
    rows = reports.html_table(df, 5).orderBy("position").collect()
    assert rows[0].html == ("<tr><th>Year</th><th>total_revenue</th><th>unit_price</th><th>order_count</th>"
                            "<th>name</th><th>note</th><th>avg_order_value</th></tr>")
    assert rows[1].html == ("<tr><td>2021</td><td>$1,234.50</td><td>$-20.00</td><td>1,234</td>"
                            "<td>A&amp;B &lt;x&gt;</td><td></td><td>2.35</td></tr>")


def test_half_up_rounding_of_decimals(spark):
    df = spark.createDataFrame([(D("2.345"),), (D("2.335"),)], "price decimal(19,3)")
    cells = [r.html for r in reports.html_table(df, 5, [F.asc("price")]).orderBy("position").collect()[1:]]
    assert cells == ["<tr><td>$2.34</td></tr>", "<tr><td>$2.35</td></tr>"]


def test_html_table_limit_order_and_empty(spark):
    df = spark.range(30).select(F.col("id").cast("int").alias("year"))
    rows = reports.html_table(df, 20, [F.desc("year")]).orderBy("position").collect()
    assert len(rows) == 21 and rows[1].html == "<tr><td>29</td></tr>"
    empty = reports.html_table(df.limit(0), 20).collect()
    assert [(r.position, r.html) for r in empty] == [(0, "<p>No data available</p>")]


def test_html_report_page(spark, scratch_dir):
    t = edge_tables(spark)
    fact = model.sales_fact(t["order_line"], t["order_header"], t["product"], t["subcategory"], t["category"])
    built = {"sales_by_year": marts.sales_by_year(t["order_header"]),
             "top_products": marts.top_products(fact),
             "sales_by_category_month": marts.sales_by_category_month(fact)}
    page = reports.html_report(spark, built, marts.executive_summary(t["order_header"]), RUN)
    lines = [r.html for r in page.orderBy("section", "position").collect()]
    text = "\n".join(lines)
    assert "Sales Analytics Report" in text and "2026-01-01 12:00:00" in text
    assert "$400.00" in text and ">3<" in text and "$80.00" in text
    assert text.count("<table>") == 3 and text.count("</table>") == 3
    path = f"{scratch_dir}/page.html"
    reports.write_page(spark, page, path)
    assert open(path, encoding="utf-8").read().startswith("<!DOCTYPE html>")


def test_report_bundle_writes_csv_and_json(spark, scratch_dir):
    t = edge_tables(spark)
    yearly = marts.sales_by_year(t["order_header"])
    manifest = reports.report_bundle(spark, {"sales_by_year": yearly}, scratch_dir, RUN).collect()
    assert {(r.output, r.format, r.rows) for r in manifest} == {
        ("sales_by_year_20260101_120000.csv", "csv", 2), ("sales_by_year_20260101_120000.json", "json", 2)}
    back = sinks.read_delimited(spark, f"{scratch_dir}/sales_by_year_20260101_120000.csv", yearly.schema, True)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, yearly.collect()))
    line = open(glob.glob(f"{scratch_dir}/sales_by_year_20260101_120000.json/part-*")[0]).readline()
    assert set(json.loads(line)) <= set(yearly.columns)


def test_csv_round_trip_of_awkward_text(spark, scratch_dir):
    # Made-up strings covering separators, quotes, line breaks, padding and scripts.
    values = ["Road, 38", 'say "hi"', "two\nlines", "cr\r", " lead", "trail ", "Zürich 東京", "", None,
              "x" * 5000]
    df = spark.createDataFrame([(i, v, D("1.5000"), dt.datetime(2024, 1, 2, 3, 4, 5, 600)) for i, v in
                                enumerate(values)],
                               "id bigint, name string, price decimal(19,4), ts timestamp_ntz")
    back = sinks.csv_export(df, f"{scratch_dir}/csv", single_file=True)
    got = {r.id: r for r in back.collect()}
    for i, v in enumerate(values):
        assert got[i].name == v or (v == "" and got[i].name is None)
        assert got[i].price == D("1.5000") and got[i].ts == dt.datetime(2024, 1, 2, 3, 4, 5, 600)
    assert len([f for f in os.listdir(f"{scratch_dir}/csv") if f.startswith("part-")]) == 1
    bulk = sinks.bulk_delimited_export(df.repartition(3), f"{scratch_dir}/bulk", sep="|")
    assert sorted(map(tuple, bulk.fillna("", ["name"]).collect())) == \
        sorted(map(tuple, df.fillna("", ["name"]).collect()))
    js = sinks.json_export(df, f"{scratch_dir}/json")
    assert sorted(map(tuple, js.fillna("", ["name"]).collect())) == \
        sorted(map(tuple, df.fillna("", ["name"]).collect()))


def test_report_escapes_data_text(spark):
    t = edge_tables(spark)
    # A made-up category name with markup characters.
    category = spark.createDataFrame([(1, 'Tools & <b>"Hand"</b>'), (2, "Garden")],
                                     "category_id bigint, category_name string")
    fact = model.sales_fact(t["order_line"], t["order_header"], t["product"], t["subcategory"], category)
    built = {"sales_by_year": marts.sales_by_year(t["order_header"]), "top_products": marts.top_products(fact),
             "sales_by_category_month": marts.sales_by_category_month(fact)}
    page = reports.html_report(spark, built, marts.executive_summary(t["order_header"]), RUN)
    body = "\n".join(r.html for r in page.where("section >= 3").collect())
    assert "Tools &amp; &lt;b&gt;&quot;Hand&quot;&lt;/b&gt;" in body
    assert "<b>" not in body and '"Hand"' not in body
