"""Percentiles of order values for any span of months, from stored monthly summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.functions.columns import month_of, year_of
from revlake.sources import lake

# Size of a summary: ranks are off by about 0.3% at most in 99 of 100 cases, for some 10 KB a month.
SKETCH_SIZE = 1000
SHARES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def store_month_summaries(order_header: DataFrame, path: str) -> DataFrame:
    """Store one row a month (of ``order_date``): its orders and a quantile sketch of ``total_due``; return them as stored.

    Copies of an order count once. Orders without a date share one row.
    """
    orders = order_header.select("order_id", "order_date", "total_due").distinct()
    months = orders.groupBy(year_of("order_date").alias("year"), month_of("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.kll_sketch_agg_double(F.col("total_due").cast("double"), SKETCH_SIZE).alias("amounts"))
    lake.counted_write(months, path)
    return order_header.sparkSession.read.parquet(path)


def _percentiles(sketch: Column) -> list[Column]:
    return [F.kll_sketch_get_quantile_double(sketch, F.lit(share)).alias(name) for name, share in SHARES.items()]


def percentiles_of(summaries: DataFrame, *by: str) -> DataFrame:
    """Orders and percentiles of the months in ``summaries`` together, or for each group of the columns ``by``.

    Filter the summaries to choose a span of months; no order is read again.
    """
    merged = summaries.groupBy(*by).agg(F.sum("orders").alias("orders"), F.kll_merge_agg_double("amounts", SKETCH_SIZE).alias("_amounts"))
    return merged.select(*by, "orders", *_percentiles(F.col("_amounts")))


def order_value_percentiles(spark: SparkSession, order_header: DataFrame, path: str) -> DataFrame:
    """Median, 90th and 99th percentile of order values for each month and year, with summaries stored at ``path``."""
    summaries = store_month_summaries(order_header, path)
    months = summaries.select(F.lit("month").alias("period"), "year", "month", "orders", *_percentiles(F.col("amounts")))
    years = percentiles_of(summaries, "year").select(F.lit("year").alias("period"), "year", F.lit(None).cast("int").alias("month"), "orders", *SHARES)
    return months.unionByName(years).orderBy("period", F.asc_nulls_first("year"), F.asc_nulls_first("month"))
