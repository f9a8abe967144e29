"""Nightly refresh of a revenue lake: apply header changes and redo only the months they touch.

The lake holds, under one base folder:

- ``processed/order_header``: header snapshots, one version for each refresh
- ``processed/sales_fact``: the line-grain fact, partitioned by year and month
- ``processed/product_month_sums``: product sums per month, partitioned alike, from which both line marts follow
- ``analytics``: the three marts
- ``quality/restated_months``: for each refresh, the months it restated

A refresh first stores the new snapshot and the list of restated months with
their old figures. Then it replaces those months and the marts, and last it marks
the refresh as applied. A run that finds an unfinished refresh completes that one,
so a stop at any point leads to the same stored state.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.functions.columns import month_of, year_of
from revlake.operators import marts, model
from revlake.operators.sets import upsert_latest
from revlake.plans.incremental import default_cutoff, incoming_changes
from revlake.session import sized_broadcast
from revlake.sources import lake

MONTH = ["year", "month"]
REPORT = ("year int, month int, orders_before bigint, orders_after bigint, revenue_before decimal(29,4), "
          "revenue_after decimal(29,4), line_revenue_before decimal(38,6), line_revenue_after decimal(38,6)")
_APPLIED = "_APPLIED"

Months = list[tuple[int | None, int | None]]


def in_months(months: Months, year: Column, month: Column) -> Column:
    """Whether a row lies in one of the months; NULL year and month are a month of their own."""
    return F.coalesce(100 * year + month, F.lit(0)).isin([100 * (y or 0) + (m or 0) for y, m in months])


def _dated(df: DataFrame) -> DataFrame:
    return df.withColumns({"year": year_of("order_date"), "month": month_of("order_date")})


def read_months(spark: SparkSession, path: str, columns: str | None = None) -> DataFrame:
    """A table partitioned by year and month; ``columns`` gives its schema when every stored month may be empty."""
    return (spark.read.schema(columns) if columns else spark.read).parquet(path)


def replace_months(df: DataFrame, path: str, months: Months) -> None:
    """Replace the given months of the table under ``path`` by the rows of ``df``; leave all others as stored.

    ``df`` has ``year`` and ``month`` and holds rows of these months only. It must
    not be computed from the table itself.
    """
    spark = df.sparkSession
    part = lambda value: "__HIVE_DEFAULT_PARTITION__" if value is None else value
    folders = [f"{path}/year={part(year)}/month={part(month)}" for year, month in months]
    before = {folder: set(lake.list_dir(spark, folder)) for folder in folders}
    (df.hint("rebalance", *MONTH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*MONTH).parquet(path))
    # A month that lost all its rows isn't among those written, so its old files are still there.
    for folder, files in before.items():
        if files & set(lake.list_dir(spark, folder)) - {"_SUCCESS"}:
            spark.createDataFrame([], df.drop(*MONTH).schema).write.mode("overwrite").parquet(folder)


class RevenueLake:
    """Paths and tables of one revenue lake."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.headers, self.fact, self.sums = (lake.zone_path(base, "processed", n) for n in ("order_header", "sales_fact", "product_month_sums"))
        self.reports = lake.zone_path(base, "quality", "restated_months")
        self.mart = lambda name: lake.zone_path(base, "analytics", name)

    def applied(self) -> int:
        """The latest refresh that is complete; 0 before the lake is filled."""
        done = [v for v in lake.committed_versions(self.spark, self.reports)
                if lake.exists(self.spark, f"{lake.version_path(self.reports, v)}/{_APPLIED}")]
        return max(done, default=0)

    def finish(self, version: int) -> None:
        lake.write_text_file(self.spark, f"{lake.version_path(self.reports, version)}/{_APPLIED}", "")

    def snapshot(self, version: int) -> DataFrame:
        return self.spark.read.parquet(lake.version_path(self.headers, version))

    def store_marts(self, headers: DataFrame) -> None:
        sums = read_months(self.spark, self.sums)
        lake.counted_write(marts.sales_by_year(headers), self.mart("sales_by_year"))
        lake.counted_write(marts.category_months_from_sums(sums), self.mart("sales_by_category_month"))
        lake.counted_write(marts.top_products_from_sums(sums), self.mart("top_products"))


def fill_lake(spark: SparkSession, tables: dict[str, DataFrame], base: str) -> None:
    """Fill an empty revenue lake from the source tables: snapshot 1, the fact, its sums and the marts."""
    store = RevenueLake(spark, base)
    lake.counted_write(tables["order_header"].distinct(), lake.version_path(store.headers, 1))
    headers = store.snapshot(1)
    fact = _dated(model.sales_fact(tables["order_line"], headers, tables["product"], tables["subcategory"], tables["category"]))
    lake.counted_write(fact.hint("rebalance", *MONTH), store.fact, partition_by=MONTH)
    lake.counted_write(marts.product_month_sums(read_months(spark, store.fact).drop(*MONTH)), store.sums, partition_by=MONTH)
    store.store_marts(headers)
    spark.createDataFrame([], REPORT).write.mode("overwrite").parquet(lake.version_path(store.reports, 1))
    store.finish(1)


def _restated(store: RevenueLake, old: DataFrame, new: DataFrame, changes: DataFrame) -> DataFrame:
    """Months with a changed order, with their orders and revenue before and after and their line revenue before."""
    # Only an order named by a change can differ, so few rows are compared in full.
    keys = sized_broadcast(changes.select("order_id").distinct(), bound_by=changes)
    before = old.join(keys, "order_id", "left_semi")
    changed = new.join(keys, "order_id", "left_semi").subtract(before).select("order_id", "order_date")
    dates = changed.select("order_date").unionByName(before.join(changed.select("order_id"), "order_id", "left_semi").select("order_date"))
    months: Months = [tuple(r) for r in _dated(dates).select(*MONTH).distinct().collect()]  # at most one row a calendar month
    if not months:
        return store.spark.createDataFrame([], REPORT)

    def totals(headers: DataFrame, when: str) -> DataFrame:
        return (_dated(headers.select("order_date", "total_due")).where(in_months(months, F.col("year"), F.col("month"))).groupBy(*MONTH)
                .agg(F.count(F.lit(1)).alias(f"orders_{when}"), F.sum("total_due").alias(f"revenue_{when}")))

    lines = read_months(store.spark, store.fact).where(in_months(months, F.col("year"), F.col("month"))).groupBy(*MONTH).agg(F.sum("line_total").alias("line_revenue_before"))
    every = store.spark.createDataFrame(months, "year int, month int")
    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [every, totals(old, "before"), totals(new, "after"), lines])
    sums = parts.withColumn("line_revenue_after", F.lit(None)).groupBy(*MONTH)
    names = [c.split()[0] for c in REPORT.split(", ")[2:]]
    types = [c.split()[1] for c in REPORT.split(", ")[2:]]
    return sums.agg(*[F.coalesce(F.max(n), F.lit(0)).cast(t).alias(n) for n, t in zip(names, types)])


def refresh_job(spark: SparkSession, base: str, changes: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Apply new header changes to the lake under ``base`` and return the months they restated.

    ``tables`` holds ``order_line``, ``product``, ``subcategory`` and ``category``.
    Changes count if they are newer than everything in the latest snapshot. A
    month is restated if a changed order lies in it, before or after the change.
    Only these months of the fact are replaced. Without new changes no month is
    returned. After a stop, the next run completes the refresh that was under way;
    changes that came later are applied by the run after it.
    """
    store = RevenueLake(spark, base)
    applied = store.applied()
    if not applied:
        raise ValueError(f"no revenue lake at {base}: fill it first")
    version = applied + 1
    report = lake.version_path(store.reports, version)
    if version not in lake.committed_versions(spark, store.reports):
        old = store.snapshot(applied)
        incoming = incoming_changes(changes, default_cutoff(old))
        lake.counted_write(upsert_latest(old, incoming, stored_unique=True), lake.version_path(store.headers, version))
        _restated(store, old, store.snapshot(version), incoming).write.mode("overwrite").parquet(report)

    new = store.snapshot(version)
    restated = spark.read.schema(REPORT).parquet(report)
    months: Months = [tuple(r) for r in restated.select(*MONTH).collect()]
    if months:
        headers = new.where(in_months(months, year_of("order_date"), month_of("order_date")))
        fact = model.sales_fact(tables["order_line"], headers, tables["product"], tables["subcategory"], tables["category"])
        replace_months(_dated(fact), store.fact, months)
        stored = read_months(spark, store.fact).where(in_months(months, F.col("year"), F.col("month")))
        replace_months(marts.product_month_sums(stored.drop(*MONTH)), store.sums, months)
        store.store_marts(new)
        after = stored.groupBy(*MONTH).agg(F.sum("line_total").alias("_after"))
        same = restated["year"].eqNullSafe(after["year"]) & restated["month"].eqNullSafe(after["month"])
        restated = restated.join(F.broadcast(after), same, "left").select(
            *[restated[c] for c in restated.columns[:-1]], F.coalesce("_after", F.lit(0)).cast("decimal(38,6)").alias("line_revenue_after"))
    store.finish(version)
    return restated.orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"))
