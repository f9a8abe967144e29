"""The batch ETL job and the full run (ETL, then reports).

ETL: land the six source tables unchanged in the raw zone, read that one
consistent copy back, validate it and store the findings (a failing check
stops the job only after its findings are stored), build the marts from
the raw copy and publish them to the analytics zone. Every write is
counted while it runs and counted again from storage. Reruns overwrite
each dataset; nothing is appended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.operators import marts, model, quality
from revlake.plans.reports import SUMMARY_NAME, report_job
from revlake.schema import SOURCE_TABLES
from revlake.session import ensure_checkpoint_dir
from revlake.sources import lake

MANIFEST_SCHEMA = "zone string, dataset string, rows_written bigint, rows_read_back bigint"


def _publish(spark: SparkSession, df: DataFrame, path: str, zone: str, name: str, rows: list) -> None:
    written = lake.counted_write(df, path)
    rows.append((zone, name, written, spark.read.parquet(path).count()))


def build_marts(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three published marts from a table set.

    Lines and headers are joined once, into product sums per month that are
    stored by a checkpoint; both line marts are computed from those.
    """
    fact = model.sales_fact(tables["order_line"], tables["order_header"], tables["product"],
                            tables["subcategory"], tables["category"])
    ensure_checkpoint_dir(fact.sparkSession)
    sums = marts.product_month_sums(fact).checkpoint()
    return {
        "sales_by_category_month": marts.category_months_from_sums(sums),
        "top_products": marts.top_products_from_sums(sums),
        "sales_by_year": marts.sales_by_year(tables["order_header"]).checkpoint(),
    }


def publish_marts(spark: SparkSession, tables: dict[str, DataFrame], lake_base: str) -> list:
    """Store the marts and the headline figures in the analytics zone; returns the marts' manifest rows."""
    rows: list = []
    for name, df in build_marts(tables).items():
        _publish(spark, df, lake.zone_path(lake_base, "analytics", name), "analytics", name, rows)
    lake.counted_write(marts.executive_summary(tables["order_header"]),
                       lake.zone_path(lake_base, "analytics", SUMMARY_NAME))
    return rows


def etl_job(spark: SparkSession, sources: dict[str, DataFrame], lake_base: str,
            severities: dict[str, str] | None = None) -> DataFrame:
    """Run extract, land, validate, transform and publish; returns the manifest of datasets written."""
    rows: list = []
    for name in SOURCE_TABLES:
        _publish(spark, sources[name], lake.zone_path(lake_base, "raw", name), "raw", name, rows)
    raw = {name: spark.read.parquet(lake.zone_path(lake_base, "raw", name)) for name in SOURCE_TABLES}

    findings_path = lake.zone_path(lake_base, "quality", "findings")
    _publish(spark, quality.validate_tables(raw, severities), findings_path, "quality", "findings", rows)
    quality.raise_on_failures(spark.read.parquet(findings_path))

    rows += publish_marts(spark, raw, lake_base)
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def full_run(spark: SparkSession, sources: dict[str, DataFrame], lake_base: str, report_dir: str,
             run_time: dt.datetime, severities: dict[str, str] | None = None) -> DataFrame:
    """ETL, then reports from the marts just written; returns (job, kind, name, rows).

    If the ETL raises, no report is written and the error propagates.
    """
    etl = etl_job(spark, sources, lake_base, severities)
    etl_rows = etl.select(F.lit("etl").alias("job"), F.col("zone").alias("kind"),
                          F.col("dataset").alias("name"), F.col("rows_written").alias("rows"))
    report = report_job(spark, lake_base, report_dir, run_time)
    report_rows = report.select(F.lit("report").alias("job"), F.col("format").alias("kind"),
                                F.col("artifact").alias("name"), "rows")
    return etl_rows.unionByName(report_rows)


def sales_fact_lake(spark: SparkSession, fact: DataFrame, path: str) -> DataFrame:
    """Store the fact partitioned by order year and month, replacing ``path``.

    Returns one row per stored partition (year, month, rows, revenue),
    computed from the stored files. A rebalance on the partition columns
    lets adaptive execution split a heavy month across several tasks.
    """
    dated = fact.withColumns({"year": F.year("order_date"), "month": F.month("order_date")})
    lake.counted_write(dated.hint("rebalance", "year", "month"), path, partition_by=["year", "month"])
    stored = spark.read.parquet(path)
    return (stored.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("line_total").alias("revenue"))
            .select(F.col("year").cast("int"), F.col("month").cast("int"), "rows", "revenue")
            .orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month")))


SALES_FACT_LAKE_SQL = """
SELECT CAST(year(h.order_date) AS INTEGER) AS year, CAST(month(h.order_date) AS INTEGER) AS month,
       count(*) AS rows, sum(l.line_total) AS revenue
FROM order_line l JOIN order_header h ON l.order_id = h.order_id
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""
