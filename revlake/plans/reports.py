"""Report rendering and publishing: HTML tables and page, CSV/JSON bundles.

Tables are rendered by Spark: an ordered ``limit`` (a bounded top-k),
cell formatting and escaping as column expressions, and ``concat`` into
``<tr>`` lines. Only those few dozen finished lines are gathered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.functions.formatting import (
    cell_text, file_stamp, html_escape, html_escape_text, number_text, page_stamp)
from revlake.sources import lake
from revlake.sources.sinks import write_csv, write_json

# The stored one-row table of headline figures, beside the marts.
SUMMARY_NAME = "executive_summary"
MART_NAMES = ("sales_by_year", "top_products", "sales_by_category_month")
# Name each mart is exported under.
EXPORT_NAMES = {"sales_by_year": "sales_by_year", "top_products": "top_products",
                "sales_by_category_month": "sales_by_category"}


def mart_order(mart: str) -> list[Column]:
    """Each mart's own row order."""
    orders = {
        "sales_by_year": lambda: [F.asc_nulls_first("year")],
        "top_products": lambda: [F.desc("total_revenue"), F.asc("product_name"), F.asc("category_name")],
        "sales_by_category_month": lambda: [F.asc_nulls_first("year"), F.asc_nulls_first("month"),
                                            F.desc("total_revenue"), F.asc("category_name")],
    }
    return orders[mart]() if mart in orders else []


# Rows shown per mart on the report page, with section headings.
REPORT_TABLES = [
    ("sales_by_year", 10, "Sales by Year"),
    ("top_products", 20, "Top 20 Products by Revenue"),
    ("sales_by_category_month", 30, "Sales by Category and Month"),
]
REPORT_TITLE = "Sales Analytics Report"
NO_DATA = "<p>No data available</p>"


def html_table(df: DataFrame, n: int = 20, order: list[Column] | None = None) -> DataFrame:
    """First ``n`` rows as HTML table lines: (position, html).

    Rows stand in ``order``, or in the table's own order if none is given.
    Position 0 is the header row; positions 1..k the rows. An empty table
    gives one row, position 0, with a 'No data available' paragraph.
    """
    spark = df.sparkSession
    cells = [F.concat(F.lit("<td>"), html_escape(cell_text(F.col(f.name), f.name, f.dataType)), F.lit("</td>"))
             for f in df.schema.fields]
    top = (df.orderBy(*order) if order else df).limit(n)
    shown = [r.html for r in top.select(F.concat(F.lit("<tr>"), *cells, F.lit("</tr>")).alias("html")).collect()]
    head = "<tr>" + "".join(f"<th>{html_escape_text(c)}</th>" for c in df.columns) + "</tr>"
    lines = [head, *shown] if shown else [NO_DATA]
    return spark.createDataFrame(list(enumerate(lines)), "position int, html string")


def _lines(spark: SparkSession, section: int, lines: list[str]) -> DataFrame:
    return spark.createDataFrame([(section, i, s) for i, s in enumerate(lines)],
                                 "section int, position int, html string")


def _figures(summary: DataFrame) -> DataFrame:
    """The headline figures as terms of a description list, with the true customer count and order average."""
    money = lambda c: F.concat(F.lit("$"), number_text(F.col(c), 2))
    shown = {
        "Revenue of all orders": money("total_revenue"),
        "Orders": number_text(F.col("total_orders"), 0),
        "Customers who ordered": number_text(F.col("unique_customers"), 0),
        "Revenue per order": money("avg_order_value"),
    }
    terms = [F.concat(F.lit(f"<dt>{name}</dt><dd>"), html_escape(value), F.lit("</dd>")) for name, value in shown.items()]
    return (summary.select(F.posexplode(F.array(F.lit("<dl>"), *terms, F.lit("</dl>"))).alias("at", "html"))
            .select(F.lit(2).alias("section"), (F.col("at") + 1).cast("int").alias("position"), "html"))


def html_report(spark: SparkSession, marts: dict[str, DataFrame], summary: DataFrame,
                run_time: dt.datetime) -> DataFrame:
    """The report page as (section, position, html); concatenated in that order it is the page."""
    parts = [
        _lines(spark, 0, ["<!DOCTYPE html>",
                          f'<html><head><meta charset="utf-8"><title>{REPORT_TITLE}</title></head><body>',
                          f"<h1>{REPORT_TITLE}</h1>"]),
        _lines(spark, 1, [f"<p>Figures as of <time>{page_stamp(run_time)}</time></p>"]),
        _lines(spark, 2, ["<h2>At a glance</h2>"]),
        _figures(summary),
    ]
    section = 3
    for name, n, heading in REPORT_TABLES:
        rows = [r.html for r in html_table(marts[name], n, mart_order(name)).orderBy("position").collect()]
        table = rows if rows == [NO_DATA] else ["<table>", *rows, "</table>"]
        end = ["</body></html>"] if name == REPORT_TABLES[-1][0] else []
        parts.append(_lines(spark, section, [f"<h2>{html_escape_text(heading)}</h2>", *table, *end]))
        section += 1
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_page(spark: SparkSession, page: DataFrame, path: str) -> None:
    """Write the rendered page lines, in order, as one HTML file."""
    lines = page.orderBy("section", "position").select("html").collect()
    lake.write_text_file(spark, path, "\n".join(r.html for r in lines) + "\n")


def report_bundle(spark: SparkSession, marts: dict[str, DataFrame], out_dir: str,
                  run_time: dt.datetime) -> DataFrame:
    """Export each mart as ``<name>_<stamp>.csv`` and ``.json`` folders; returns the manifest."""
    stamp = file_stamp(run_time)
    rows = []
    for mart, df in marts.items():
        # Marts are small: one sorted partition makes one file with one header.
        single = df.repartition(1)
        ordered = single.sortWithinPartitions(*mart_order(mart)) if mart_order(mart) else single
        base = f"{EXPORT_NAMES.get(mart, mart)}_{stamp}"
        rows.append((f"{base}.csv", mart, "csv", write_csv(ordered, f"{out_dir.rstrip('/')}/{base}.csv")))
        rows.append((f"{base}.json", mart, "json", write_json(ordered, f"{out_dir.rstrip('/')}/{base}.json")))
    return spark.createDataFrame(rows, "output string, mart string, format string, rows bigint")


def report_file_name(run_time: dt.datetime) -> str:
    return f"sales_report_{file_stamp(run_time)}.html"


def report_job(spark: SparkSession, lake_base: str, report_dir: str, run_time: dt.datetime) -> DataFrame:
    """Read the stored marts and publish CSV, JSON and one HTML page; returns (artifact, format, rows).

    Works on any session: it reads only what the ETL stored under
    ``<lake_base>/analytics``, the marts and the headline figures.
    """
    stored = {m: spark.read.parquet(lake.zone_path(lake_base, "analytics", m)) for m in (*MART_NAMES, SUMMARY_NAME)}
    summary = stored.pop(SUMMARY_NAME)
    bundle = report_bundle(spark, stored, report_dir, run_time)
    page = html_report(spark, stored, summary, run_time)
    html_name = report_file_name(run_time)
    write_page(spark, page, f"{report_dir.rstrip('/')}/{html_name}")
    shown = sum(stored[m].limit(n).count() for m, n, _ in REPORT_TABLES)
    html_row = spark.createDataFrame([(html_name, "html", shown)], "artifact string, format string, rows bigint")
    return bundle.select(F.col("output").alias("artifact"), "format", "rows").unionByName(html_row)
