"""Ready-to-run queries: each takes ``(spark, base)`` and reads the tables under ``base``.

``base`` is a folder holding one Parquet dataset per table
(``<base>/order_header.parquet`` and so on). Each function wires the
library's operators to those tables with their default parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.operators import (
    baskets,
    forecast,
    history,
    layout,
    marts,
    model,
    names,
    percentiles,
    quality,
    recommend,
    retention,
    segments,
    sets,
    snapshots,
    windows,
)
from revlake.plans import etl, processed, reports
from revlake.plans import incremental as inc
from revlake.schema import ORDER_HEADER, ORDER_HEADER_CHANGES, ORDER_LINE, SOURCE_TABLES
from revlake.session import dealt_by_key, new_run_dir
from revlake.sources import catalog, exports, sinks
from revlake.sources import lake as lake_mod
from revlake.sources.tables import Tables, table_path
from revlake.streaming import jobs as streams


def _fact(t: Tables, with_gap: bool = False) -> DataFrame:
    return model.sales_fact(t.order_line, t.order_header, t.product, t.subcategory, t.category,
                            with_gap=with_gap)


def sales_fact(spark: SparkSession, base: str) -> DataFrame:
    """Line-grain fact: each order line with its order's customer and date and its product names."""
    return _fact(Tables(spark, base))


def order_lines_join(spark: SparkSession, base: str) -> DataFrame:
    """Order lines paired with every stored copy of their order header."""
    t = Tables(spark, base)
    return model.order_lines_join(t.order_line, t.order_header)


def product_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    """Each product with its subcategory and category, misses kept as NULL."""
    t = Tables(spark, base)
    return model.product_hierarchy(t.product, t.subcategory, t.category)


def orders_with_customer(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose customer exists in the customer dimension."""
    t = Tables(spark, base)
    return model.orders_with_customer(t.order_header, t.customer_dim)


def broadcast_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Order lines with product, subcategory and category names, without the header join."""
    t = Tables(spark, base)
    return model.broadcast_enrich(t.order_line, t.product, t.subcategory, t.category)


def sales_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Yearly mart: header revenue, mean order value, orders and distinct customers."""
    return marts.sales_by_year(Tables(spark, base).order_header)


def sales_by_category_month(spark: SparkSession, base: str) -> DataFrame:
    """Flagship mart: line revenue, lines, mean line total and quantity per month and category."""
    return marts.sales_by_category_month(_fact(Tables(spark, base)))


def sales_by_category_year(spark: SparkSession, base: str) -> DataFrame:
    """Line revenue, lines and mean line total per year and category."""
    return marts.sales_by_category_year(_fact(Tables(spark, base)))


def category_year_orders(spark: SparkSession, base: str) -> DataFrame:
    """Line revenue, distinct orders and mean line total per category and year."""
    return marts.category_year_orders(_fact(Tables(spark, base)))


def category_year_all(spark: SparkSession, base: str) -> DataFrame:
    """Line revenue per category and year, keeping uncategorised products."""
    t = Tables(spark, base)
    dim = model.product_hierarchy(t.product, t.subcategory, t.category)
    return marts.category_year_all(t.order_line, t.order_header, dim)


def monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Header revenue per calendar month with orders."""
    return marts.monthly_revenue(Tables(spark, base).order_header)


def revenue_totals(spark: SparkSession, base: str) -> DataFrame:
    """Overall totals (NULL year) and the totals of 2024, one row each."""
    h = Tables(spark, base).order_header
    return marts.revenue_totals(h).unionByName(marts.revenue_totals(h, 2024))


def executive_summary(spark: SparkSession, base: str) -> DataFrame:
    """The report's four headline figures, as roll-ups and as true totals."""
    return marts.executive_summary(Tables(spark, base).order_header)


def top_products(spark: SparkSession, base: str) -> DataFrame:
    """The 50 product names with the most line revenue."""
    return marts.top_products(_fact(Tables(spark, base)))


def top_customers(spark: SparkSession, base: str) -> DataFrame:
    """The 10 customers with the most header spend."""
    return marts.top_customers(Tables(spark, base).order_header)


def limit_rows(spark: SparkSession, base: str) -> DataFrame:
    """The first 10 order headers in key order."""
    return marts.limit_rows(Tables(spark, base).order_header, 10)


def uncategorised_sales(spark: SparkSession, base: str) -> DataFrame:
    """Line revenue the category marts drop, per month and reason."""
    return marts.uncategorised_sales(_fact(Tables(spark, base), with_gap=True))


def approx_unique_customers_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Distinct customers per year from HyperLogLog sketches."""
    return marts.approx_unique_customers_by_year(Tables(spark, base).order_header)


def revenue_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Header subtotals against line revenue per month, with mismatched orders."""
    t = Tables(spark, base)
    return marts.revenue_reconciliation(t.order_header, t.order_line)


def order_rank_in_year(spark: SparkSession, base: str) -> DataFrame:
    """Every order numbered within its year by total due, highest first."""
    return windows.order_rank_in_year(Tables(spark, base).order_header)


def top_customers_per_year(spark: SparkSession, base: str) -> DataFrame:
    """Each year's ten highest-spending customers, ties sharing a rank."""
    return windows.top_customers_per_year(Tables(spark, base).order_header)


def month_over_month(spark: SparkSession, base: str) -> DataFrame:
    """Header revenue change against the previous month with orders."""
    return windows.month_over_month(Tables(spark, base).order_header)


def category_month_over_month(spark: SparkSession, base: str) -> DataFrame:
    """Line revenue change per category against its previous month with sales."""
    return windows.category_month_over_month(_fact(Tables(spark, base)))


def product_performance(spark: SparkSession, base: str) -> DataFrame:
    """Each product's revenue with its rank and share inside its category."""
    return windows.product_performance(_fact(Tables(spark, base)))


def high_value_orders(spark: SparkSession, base: str) -> DataFrame:
    """Order headers with a total due above 10,000."""
    return sets.high_value_orders(Tables(spark, base).order_header, 10000)


def orders_since(spark: SparkSession, base: str) -> DataFrame:
    """Order headers dated on or after 2025-01-01."""
    return sets.orders_since(Tables(spark, base).order_header, dt.date(2025, 1, 1))


def distinct_rows(spark: SparkSession, base: str) -> DataFrame:
    """Order lines with exact copies removed."""
    return sets.distinct_rows(Tables(spark, base).order_line)


def union_all(spark: SparkSession, base: str) -> DataFrame:
    """Stored headers followed by every incoming header change, nothing removed."""
    t = Tables(spark, base)
    return sets.union_all(t.order_header, t.order_header_changes)


def latest_per_key(spark: SparkSession, base: str) -> DataFrame:
    """The newest change of each order in the change feed."""
    return sets.latest_per_key(Tables(spark, base).order_header_changes)


def incremental_load(spark: SparkSession, base: str) -> DataFrame:
    """Upsert the change feed into the stored headers; returns the new snapshot read back."""
    t = Tables(spark, base)
    result = inc.incremental_load(spark, t.order_header, t.order_header_changes,
                                  new_run_dir(spark, "order_header_snapshots"))
    return result.snapshot


def refreshed_sales_by_year(spark: SparkSession, base: str) -> DataFrame:
    """The yearly mart rebuilt from the header snapshot after an incremental load."""
    t = Tables(spark, base)
    root = new_run_dir(spark, "refresh")
    result = inc.incremental_load(spark, t.order_header, t.order_header_changes, f"{root}/order_header")
    return inc.refresh_sales_by_year(spark, result.snapshot, f"{root}/analytics/sales_by_year")


def validate_tables(spark: SparkSession, base: str) -> DataFrame:
    """Quality findings over the six source tables."""
    return quality.validate_tables(Tables(spark, base).many(SOURCE_TABLES))


def referential_integrity(spark: SparkSession, base: str) -> DataFrame:
    """Broken references between the source tables, per relationship."""
    names = {name for rel in quality.RELATIONSHIPS for name in (rel[1], rel[3])}
    return quality.referential_integrity(Tables(spark, base).many(sorted(names)))


def delimited_scan(spark: SparkSession, base: str) -> DataFrame:
    """Export lines without each file's header line and its copies."""
    return exports.delimited_scan(Tables(spark, base).export_lines)


def tolerant_parse(spark: SparkSession, base: str) -> DataFrame:
    """Order export lines parsed into date text and total due, bad lines flagged."""
    kept = exports.delimited_scan(Tables(spark, base).export_lines)
    return exports.parse_order_exports(kept).drop("reason")


def text_year_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue, orders and mean total of 2024 from the order exports."""
    kept = exports.delimited_scan(Tables(spark, base).export_lines)
    return exports.text_year_revenue(exports.parse_order_exports(kept), "2024")


def text_orders_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and orders per year from the order exports."""
    kept = exports.delimited_scan(Tables(spark, base).export_lines)
    return exports.text_orders_by_year(exports.parse_order_exports(kept))


def text_quantity_by_product(spark: SparkSession, base: str) -> DataFrame:
    """Quantity sold per product name from the line and product exports."""
    kept = exports.delimited_scan(Tables(spark, base).export_lines)
    return exports.text_quantity_by_product(kept)


def csv_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Export files ingested into typed tables with a quarantine; counts per file."""
    return exports.csv_ingest(spark, Tables(spark, base).export_lines, new_run_dir(spark, "csv_ingest"))


# Run time stamped on reports and exported file names by the ready-to-run queries.
REPORT_RUN_TIME = dt.datetime(2026, 1, 1, 12, 0, 0)


def csv_export(spark: SparkSession, base: str) -> DataFrame:
    """The product table written as CSV and read back."""
    return sinks.csv_export(Tables(spark, base).product, new_run_dir(spark, "csv_export"))


def json_export(spark: SparkSession, base: str) -> DataFrame:
    """The header change feed written as JSON Lines and read back."""
    return sinks.json_export(Tables(spark, base).order_header_changes, new_run_dir(spark, "json_export"))


def bulk_delimited_export(spark: SparkSession, base: str) -> DataFrame:
    """The header table dumped as delimited text and read back."""
    return sinks.bulk_delimited_export(Tables(spark, base).order_header, new_run_dir(spark, "bulk_export"))


def verified_write(spark: SparkSession, base: str) -> DataFrame:
    """Order lines written to Parquet with written and read-back counts."""
    return sinks.verified_write(spark, Tables(spark, base).order_line, new_run_dir(spark, "verified_write"))


def raw_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The six source tables landed unchanged; rows per table."""
    return sinks.raw_snapshot(spark, Tables(spark, base).many(SOURCE_TABLES), new_run_dir(spark, "raw"))


def _marts(t: Tables) -> dict[str, DataFrame]:
    return etl.build_marts(t.many(SOURCE_TABLES))


def publish_zones(spark: SparkSession, base: str) -> DataFrame:
    """Source tables and marts written to their lake zones; rows per dataset."""
    t = Tables(spark, base)
    tables = {**t.many(SOURCE_TABLES), **_marts(t)}
    return sinks.publish_zones(spark, tables, new_run_dir(spark, "lake"))


def extract_tables(spark: SparkSession, base: str) -> DataFrame:
    """Extract the six source tables by schema-qualified name and count their rows."""
    names = ["sales.order_header", "sales.order_line", "sales.customer_dim", "production.product",
             "production.subcategory", "production.category"]
    t = Tables(spark, base)
    _, counts = catalog.extract_tables(spark, names, lambda qualified, name: t.get(name))
    return counts


def bucketed_orders_table(spark: SparkSession, base: str) -> DataFrame:
    """Order headers saved as a table bucketed by customer and read back by name."""
    return sinks.bucketed_table(Tables(spark, base).order_header, "order_header_bucketed",
                                path=new_run_dir(spark, "order_header_bucketed"))


def sql_over_views(spark: SparkSession, base: str) -> DataFrame:
    """Category revenue per year answered by SQL text over registered views."""
    t = Tables(spark, base)
    views = t.many(["order_header", "order_line", "product", "subcategory", "category"])
    views["order_line"], views["order_header"] = dealt_by_key("order_id", views["order_line"], views["order_header"])
    return catalog.sql_over_views(spark, views, catalog.CATEGORY_YEAR_SQL_TEXT,
                                  {"since": dt.date(2021, 1, 1)})


def html_table(spark: SparkSession, base: str) -> DataFrame:
    """The yearly mart as HTML table lines."""
    yearly = marts.sales_by_year(Tables(spark, base).order_header)
    return reports.html_table(yearly, 20, reports.mart_order("sales_by_year"))


def html_report(spark: SparkSession, base: str) -> DataFrame:
    """The report page built from the marts and written as one HTML file; its lines."""
    t = Tables(spark, base)
    page = reports.html_report(spark, _marts(t), marts.executive_summary(t.order_header), REPORT_RUN_TIME)
    out = new_run_dir(spark, "report")
    reports.write_page(spark, page, f"{out}/{reports.report_file_name(REPORT_RUN_TIME)}")
    return page


def report_bundle(spark: SparkSession, base: str) -> DataFrame:
    """The three marts exported as CSV and JSON; the manifest."""
    return reports.report_bundle(spark, _marts(Tables(spark, base)), new_run_dir(spark, "bundle"),
                                 REPORT_RUN_TIME)


def report_job(spark: SparkSession, base: str) -> DataFrame:
    """Store the marts built from the tables, then publish them from storage."""
    t = Tables(spark, base)
    lake_base = new_run_dir(spark, "lake")
    etl.publish_marts(spark, t.many(SOURCE_TABLES), lake_base)
    return reports.report_job(spark, lake_base, new_run_dir(spark, "reports"), REPORT_RUN_TIME)


def etl_job(spark: SparkSession, base: str) -> DataFrame:
    """The batch ETL into a fresh lake; the manifest of datasets written."""
    return etl.etl_job(spark, Tables(spark, base).many(SOURCE_TABLES), new_run_dir(spark, "lake"))


def full_run(spark: SparkSession, base: str) -> DataFrame:
    """ETL then reports into fresh folders; both manifests."""
    return etl.full_run(spark, Tables(spark, base).many(SOURCE_TABLES), new_run_dir(spark, "lake"),
                        new_run_dir(spark, "reports"), REPORT_RUN_TIME)


def sales_fact_lake(spark: SparkSession, base: str) -> DataFrame:
    """The fact stored partitioned by year and month; rows and revenue per partition."""
    return etl.sales_fact_lake(spark, _fact(Tables(spark, base)), new_run_dir(spark, "sales_fact"))


def customer_rfm(spark: SparkSession, base: str) -> DataFrame:
    """Exact recency, frequency and monetary scores per customer."""
    return segments.customer_rfm(Tables(spark, base).order_header)


def customer_rfm_approx(spark: SparkSession, base: str) -> DataFrame:
    """RFM scores from approximate quintile boundaries."""
    return segments.customer_rfm_approx(Tables(spark, base).order_header)


def customer_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Customers in four k-means segments of their RFM measures."""
    rfm = segments.rfm_measures(Tables(spark, base).order_header)
    return segments.customer_clusters(rfm, k=4, seed=42)


def streaming_monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Monthly header revenue and orders from the headers read as a stream."""
    run = new_run_dir(spark, "stream_monthly")
    headers = streams.stream_table(spark, table_path(base, "order_header"), ORDER_HEADER)
    return streams.streaming_monthly_revenue(spark, headers, f"{run}/result", f"{run}/checkpoint")


def streaming_sales_fact(spark: SparkSession, base: str) -> DataFrame:
    """Fact rows appended as order lines arrive as a stream."""
    t = Tables(spark, base)
    run = new_run_dir(spark, "stream_fact")
    lines = streams.stream_table(spark, table_path(base, "order_line"), ORDER_LINE)
    return streams.streaming_sales_fact(spark, lines, t.order_header, t.product, t.subcategory, t.category,
                                        f"{run}/sink", f"{run}/checkpoint")


def change_feed_stream_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Latest header state maintained from the change feed read as a stream."""
    t = Tables(spark, base)
    run = new_run_dir(spark, "stream_upsert")
    changes = streams.stream_table(spark, table_path(base, "order_header_changes"), ORDER_HEADER_CHANGES)
    return streams.change_feed_stream_upsert(spark, t.order_header, changes, f"{run}/state",
                                             f"{run}/checkpoint")


def sales_by_territory_year(spark: SparkSession, base: str) -> DataFrame:
    """Header revenue, orders and customers per territory and year."""
    t = Tables(spark, base)
    return marts.sales_by_territory_year(t.order_header, t.customer_dim)


def channel_month(spark: SparkSession, base: str) -> DataFrame:
    """Header revenue and orders per month and channel, with shares."""
    return marts.channel_month(Tables(spark, base).order_header)


def order_status_month(spark: SparkSession, base: str) -> DataFrame:
    """Orders and header revenue per month and status."""
    return marts.order_status_month(Tables(spark, base).order_header)


def repartition_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Order headers hashed into 10 partitions by customer, reported as rows per partition."""
    return layout.partition_sizes(layout.repartition_by_key(Tables(spark, base).order_header, 10, "customer_id"))


def _check(spark: SparkSession, base: str, check: str) -> DataFrame:
    return quality.validate_tables(Tables(spark, base).many(SOURCE_TABLES), checks=[check])


def check_row_count(spark: SparkSession, base: str) -> DataFrame:
    """Row-count findings of the six source tables."""
    return _check(spark, base, "row_count")


def check_nulls(spark: SparkSession, base: str) -> DataFrame:
    """NULL-count findings per column of the six source tables."""
    return _check(spark, base, "nulls")


def check_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Duplicate-row findings of the six source tables."""
    return _check(spark, base, "duplicates")


def check_range(spark: SparkSession, base: str) -> DataFrame:
    """Negative-total findings of the header table."""
    return _check(spark, base, "negative")


def product_margin(spark: SparkSession, base: str) -> DataFrame:
    """Line revenue, standard cost and margin per product."""
    t = Tables(spark, base)
    return marts.product_margin(t.order_line, t.order_header, t.product, t.subcategory, t.category)


def sales_by_person_year(spark: SparkSession, base: str) -> DataFrame:
    """Reseller revenue, orders and customers per sales person and year."""
    return marts.sales_by_person_year(Tables(spark, base).order_header)


def customer_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Active customers per first-order month and months since."""
    return marts.customer_cohorts(Tables(spark, base).order_header)


def category_channel_year(spark: SparkSession, base: str) -> DataFrame:
    """Line revenue and lines per year, category and channel."""
    t = Tables(spark, base)
    return marts.category_channel_year(t.order_line, t.order_header, t.product, t.subcategory, t.category)


def order_history(spark: SparkSession, base: str) -> DataFrame:
    """Every known version of each order header with the time it was valid, stored and read back."""
    t = Tables(spark, base)
    stored = history.load_history(spark, t.order_header, t.order_header_changes, new_run_dir(spark, "order_history"))
    return stored.drop("change_id")


def late_change_audit(spark: SparkSession, base: str) -> DataFrame:
    """Header changes made 30 days or more after the order date, and the revenue they moved, per month."""
    t = Tables(spark, base)
    return history.late_change_audit(t.order_header, t.order_header_changes)


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of products that share orders, with their lift."""
    return baskets.products_bought_together(Tables(spark, base).order_line)


def sales_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Monthly category revenue forecast for the coming year, and blind for the past one."""
    return forecast.sales_forecast(marts.sales_by_category_month(_fact(Tables(spark, base)), ordered=False))


def order_lines_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Each order line with its header as it stood when the line was last changed."""
    t = Tables(spark, base)
    return history.order_lines_as_of(t.order_line, t.order_header, t.order_header_changes)


def snapshot_diff(spark: SparkSession, base: str) -> DataFrame:
    """Orders that an incremental load added or changed, with the columns that changed."""
    t = Tables(spark, base)
    loaded = inc.incremental_load(spark, t.order_header, t.order_header_changes, new_run_dir(spark, "snapshots"))
    return snapshots.snapshot_diff(t.order_header, loaded.snapshot, "order_id")


def time_to_next_order(spark: SparkSession, base: str) -> DataFrame:
    """How long customers take to order again."""
    return retention.time_to_next_order(Tables(spark, base).order_header)


def order_value_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Median and high order values per month and year, from stored monthly summaries."""
    return percentiles.order_value_percentiles(spark, Tables(spark, base).order_header, new_run_dir(spark, "month_summaries"))


def product_name_groups(spark: SparkSession, base: str) -> DataFrame:
    """Products whose names are one name spelt differently."""
    return names.product_name_groups(Tables(spark, base).product)


def processed_zone_job(spark: SparkSession, base: str) -> DataFrame:
    """Clean copies of the source tables in a fresh lake, with orphan order lines held back; rows per table."""
    return processed.processed_zone_job(spark, Tables(spark, base).many(SOURCE_TABLES), new_run_dir(spark, "lake"))


def product_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """The ten products that each customer is most likely to buy next."""
    t = Tables(spark, base)
    return recommend.product_recommendations(t.order_header, t.order_line, t.product)
