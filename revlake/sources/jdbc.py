"""JDBC sources: whole-table scans split across tasks, and incremental scans filtered in the database.

A plain ``spark.read.jdbc(url, table)`` reads the whole table in one task.
``jdbc_table_scan`` first asks the database for the bounds of an integer
column, then reads ``partitions`` ranges in parallel. Spark's ranges are
only strides: the first range also takes values below the lower bound and
NULLs, the last takes values above the upper bound, so every row is read
exactly once whatever the bounds are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.functions.columns import wall_time


def _options(url: str, user: str | None, password: str | None, driver: str | None, **extra) -> dict:
    opts = {"url": url}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver is not None:
        opts["driver"] = driver
    opts.update({k: str(v) for k, v in extra.items() if v is not None})
    return opts


def column_bounds(spark: SparkSession, url: str, table: str, column: str, user: str | None = None,
                  password: str | None = None, driver: str | None = None) -> tuple[int | None, int | None]:
    """min and max of ``column``, computed by the database (aggregate pushed down)."""
    df = spark.read.format("jdbc").options(**_options(url, user, password, driver, dbtable=table)).load()
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return row["lo"], row["hi"]


def jdbc_table_scan(spark: SparkSession, url: str, table: str, partition_column: str, partitions: int,
                    user: str | None = None, password: str | None = None, driver: str | None = None,
                    fetch_size: int = 10_000) -> DataFrame:
    """Read a whole table in ``partitions`` parallel ranges of an integer column.

    An empty table, or one whose column is all NULL, is read in one task.
    """
    lo, hi = column_bounds(spark, url, table, partition_column, user, password, driver)
    reader = spark.read.format("jdbc").options(**_options(url, user, password, driver, dbtable=table,
                                                          fetchsize=fetch_size))
    if lo is None or hi is None or partitions <= 1 or lo == hi:
        return reader.load()
    return (reader.option("partitionColumn", partition_column).option("lowerBound", str(lo))
            .option("upperBound", str(int(hi) + 1)).option("numPartitions", str(partitions)).load())


def jdbc_incremental_scan(spark: SparkSession, url: str, table: str, cutoff: dt.datetime,
                          column: str = "modified_at", user: str | None = None, password: str | None = None,
                          driver: str | None = None) -> DataFrame:
    """Rows with ``column`` strictly after ``cutoff``, filtered by the database.

    The cut-off is a typed literal in the DataFrame plan; Spark's JDBC dialect
    renders it into the pushed-down WHERE clause (visible as ``PushedFilters``),
    so no caller text is spliced into SQL and only new rows cross the wire.
    """
    df = spark.read.format("jdbc").options(**_options(url, user, password, driver, dbtable=table,
                                                      preferTimestampNTZ="true")).load()
    return df.where(F.col(column) > wall_time(cutoff))


def jdbc_query(spark: SparkSession, url: str, query: str, user: str | None = None,
               password: str | None = None, driver: str | None = None) -> DataFrame:
    """Have the database answer a whole SQL statement (``query`` option); one task reads the result."""
    return spark.read.format("jdbc").options(**_options(url, user, password, driver, query=query)).load()
