"""Order headers over time: every known version with its validity, and an audit of late changes.

A version is one ``order_id`` and ``modified_at``. Where several rows share
both, a change beats a stored header and the greatest ``change_id`` wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlake.functions.columns import month_of, wall_time, year_of
from revlake.sources import lake


def order_versions(headers: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per version: the header columns and the ``change_id`` it came from (NULL for a stored header).

    ``headers`` may carry a ``change_id`` itself, as a stored history does.
    """
    stored = headers if "change_id" in headers.columns else headers.withColumn("change_id", F.lit(None).cast("bigint"))
    both = stored.unionByName(changes.select(stored.columns))
    row = F.struct("change_id", F.struct(*both.columns).alias("row"))
    # A NULL change id sorts lowest, so a change wins over a stored header.
    return both.groupBy("order_id", "modified_at").agg(F.max(row).alias("best")).select("best.row.*")


def with_validity(versions: DataFrame) -> DataFrame:
    """Add ``valid_to``: when the order's next version starts, NULL for its latest."""
    later = Window.partitionBy("order_id").orderBy("modified_at")
    return versions.withColumn("valid_to", F.lead("modified_at").over(later))


def load_history(spark: SparkSession, headers: DataFrame, changes: DataFrame, root: str) -> DataFrame:
    """Bring the history stored under ``root`` up to date and return it as stored.

    Each load writes a new version folder from the one before it. Changes that
    arrive late take their place by ``modified_at``; changes loaded before
    alter nothing.
    """
    versions = order_versions(headers, changes)
    known = lake.committed_versions(spark, root)
    if known:
        versions = order_versions(spark.read.parquet(lake.version_path(root, known[-1])).drop("valid_to"), versions)
    path = lake.version_path(root, known[-1] + 1 if known else 1)
    lake.counted_write(with_validity(versions), path)
    return spark.read.parquet(path)


def orders_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The orders as they stood at ``moment``, at most one row per order."""
    at = wall_time(moment)
    return history.where((F.col("modified_at") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def order_lines_as_of(order_line: DataFrame, headers: DataFrame, changes: DataFrame) -> DataFrame:
    """Each order line with its header as it stood when the line was last changed.

    Copies of a line count once. A header version stamped at exactly the line's
    time is the one that counts. The header's columns are NULL where no version is
    known that early, or the order is unknown.
    """
    version = ["customer_id", "order_date", "status", "total_due"]
    lines = order_line.select("line_id", "order_id", "product_id", "line_total", F.col("modified_at").alias("line_modified_at")).distinct()
    valid = with_validity(order_versions(headers, changes)).select(
        F.col("order_id").alias("_order"), *version, F.col("modified_at").alias("header_modified_at"), "valid_to")
    at = F.col("line_modified_at")
    # Versions of an order don't overlap, so a line meets one at most.
    met = (F.col("order_id") == F.col("_order")) & (F.col("header_modified_at") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return lines.join(valid, met, "left").select(*lines.columns, *version, "header_modified_at")


def late_change_audit(headers: DataFrame, changes: DataFrame, days: int = 30) -> DataFrame:
    """Versions stamped at least ``days`` days after their order date, per month of change.

    ``revenue_moved`` sums the change of ``total_due`` against the version
    before; an order's first known version has none and only counts in
    ``orders`` and ``changes``.
    """
    earlier = Window.partitionBy("order_id").orderBy("modified_at")
    versions = order_versions(headers, changes).select(
        "order_id", "order_date", "modified_at", F.lag("modified_at").over(earlier).isNotNull().alias("compared"),
        (F.col("total_due") - F.lag("total_due").over(earlier)).alias("moved"))
    late = versions.where(F.datediff(F.to_date("modified_at"), "order_date") >= days)
    return (late.groupBy(year_of("modified_at").alias("year"), month_of("modified_at").alias("month"))
            .agg(F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("changes"),
                 F.count_if("compared").alias("compared"),
                 F.coalesce(F.sum("moved"), F.lit(0)).cast("decimal(29,4)").alias("revenue_moved"))
            .orderBy("year", "month"))


_VERSIONS_SQL = """
WITH u AS (SELECT *, CAST(NULL AS BIGINT) AS change_id FROM order_header
           UNION ALL BY NAME SELECT * FROM order_header_changes),
v AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY order_id, modified_at
                                                 ORDER BY change_id DESC NULLS LAST) = 1)
"""

ORDER_HISTORY_SQL = _VERSIONS_SQL + """
SELECT * EXCLUDE (change_id), lead(modified_at) OVER (PARTITION BY order_id ORDER BY modified_at) AS valid_to FROM v
"""

ORDER_LINES_AS_OF_SQL = _VERSIONS_SQL + """
, l AS (SELECT DISTINCT line_id, order_id, product_id, line_total, modified_at FROM order_line)
SELECT l.line_id, l.order_id, l.product_id, l.line_total, l.modified_at AS line_modified_at,
       v.customer_id, v.order_date, v.status, v.total_due, v.modified_at AS header_modified_at
FROM l ASOF LEFT JOIN v ON l.order_id = v.order_id AND l.modified_at >= v.modified_at
"""

LATE_CHANGE_AUDIT_SQL = _VERSIONS_SQL + """
, w AS (SELECT *, lag(total_due) OVER (PARTITION BY order_id ORDER BY modified_at) AS before FROM v)
SELECT CAST(year(modified_at) AS INTEGER) AS year, CAST(month(modified_at) AS INTEGER) AS month,
       count(DISTINCT order_id) AS orders, count(*) AS changes, count(before) AS compared,
       coalesce(sum(total_due - before), 0) AS revenue_moved
FROM w WHERE CAST(modified_at AS DATE) - order_date >= 30 GROUP BY 1, 2
"""
