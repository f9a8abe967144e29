"""Retention: erase customers who have been inactive for long from the raw zone.

The order tables keep every amount; they only forget whose order it was. Each
table is replaced by way of a cleaned copy aside. A run that was stopped leaves
either the old table or that copy whole, and the next run goes on from there.
``customer_dim`` comes last, and text exports come first: what is still stored
then always tells which customers remain to be erased.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.functions.csvtext import field, split_fields, strip_cr, trim_ws, well_formed
from revlake.session import sized_broadcast
from revlake.sources import lake
from revlake.sources.exports import ORDERS_EXPORT_FIELDS, ORDERS_PREFIX

INACTIVE_SINCE = dt.datetime(2023, 1, 1)
# In the order in which they are erased.
TABLES = ["export_lines", "order_header", "order_header_changes", "customer_dim"]


def expired_customers(customer_dim: DataFrame, headers: list[DataFrame], since: dt.datetime) -> DataFrame:
    """``customer_id`` of all customers whose every row was last changed before ``since``.

    A row without a time of change counts as recent.
    """
    rows = customer_dim.select("customer_id", "modified_at")
    for table in headers:
        rows = rows.unionByName(table.select("customer_id", "modified_at"))
    old = F.coalesce(F.col("modified_at") < F.lit(since).cast("timestamp_ntz"), F.lit(False))
    return rows.where("customer_id is not null").groupBy("customer_id").agg(F.bool_and(old).alias("_old")).where("_old").select("customer_id")


def _export_lines_kept(lines: DataFrame, expired: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Lines that name no expired customer; order lines that can't be read go too, since they may name one."""
    text = strip_cr(F.col("line"))
    fields = F.when(well_formed(text), split_fields(text))
    place = ORDERS_EXPORT_FIELDS.index
    named = (lines.withColumn("_orders", F.coalesce(F.col("file_name").startswith(ORDERS_PREFIX) & F.col("file_name").endswith(".csv"), F.lit(False)))
             .withColumn("_fields", F.when(F.col("_orders"), fields))
             .withColumn("_readable", ~F.col("_orders") | F.coalesce(F.size("_fields") == len(ORDERS_EXPORT_FIELDS), F.lit(False)))
             .where("_readable")
             .withColumn("_customer", trim_ws(field(F.col("_fields"), place("customer_id"))).try_cast("bigint"))
             .withColumn("_account", trim_ws(field(F.col("_fields"), place("account_number")))))
    ids = expired.select(F.col("customer_id").alias("_customer"))
    accounts = (customer_dim.join(expired, "customer_id", "left_semi").select(trim_ws(F.col("account_number")).alias("_account"))
                .where("_account != ''").distinct())
    return (named.join(sized_broadcast(ids), "_customer", "left_anti").join(sized_broadcast(accounts), "_account", "left_anti")
            .select(lines.columns))


def _without_names(headers: DataFrame, expired: DataFrame) -> DataFrame:
    """All header rows; those of expired customers lose customer and comment."""
    gone = sized_broadcast(expired.select(F.col("customer_id").alias("_gone")))
    marked = headers.join(gone, headers["customer_id"] == gone["_gone"], "left")
    kept = lambda name: F.when(F.col("_gone").isNull(), headers[name]).alias(name)
    return marked.select([kept(c) if c in ("customer_id", "comment") else headers[c] for c in headers.columns])


def _counts(df: DataFrame, named: Column) -> tuple[int, int]:
    found = df.agg(F.count(F.lit(1)), F.count_if(named)).first()
    return found[0], found[1]


def erase_inactive_customers(spark: SparkSession, raw_path: str, since: dt.datetime = INACTIVE_SINCE) -> DataFrame:
    """Erase customers without any change since ``since`` from the tables stored under ``raw_path``.

    - ``customer_dim`` loses their rows.
    - ``order_header`` and ``order_header_changes`` keep all rows, but theirs lose ``customer_id`` and ``comment``.
    - ``export_lines`` loses the order lines that name them by id or account number, and order lines that can't be read.

    A customer is known by the rows of the first three tables; ids that appear
    only in exports are left alone. Returns per table ``rows_before``,
    ``rows_after`` and ``rows_changed`` (rows that lost their customer). A second
    run changes nothing. After a stop, the next run completes the erasure. The
    tables shouldn't be read or loaded meanwhile.
    """
    path = lambda name: f"{raw_path.rstrip('/')}/{name}"
    aside = lambda name: f"{raw_path.rstrip('/')}/_erasing_{name}"
    whole = lambda folder: lake.exists(spark, f"{folder}/_SUCCESS")
    for name in TABLES:
        if not whole(path(name)) and whole(aside(name)):  # stopped while the table was being replaced
            spark.read.parquet(aside(name)).write.mode("overwrite").parquet(path(name))

    report = []
    for name in TABLES:
        stored = {n: spark.read.parquet(path(n)) for n in TABLES}
        expired = expired_customers(stored["customer_dim"], [stored["order_header"], stored["order_header_changes"]], since)
        table = stored[name]
        if name == "export_lines":
            cleaned = _export_lines_kept(table, expired, stored["customer_dim"])
        elif name == "customer_dim":
            cleaned = table.join(sized_broadcast(expired), "customer_id", "left_anti").select(table.columns)
        else:
            cleaned = _without_names(table, expired)
        names_customer = F.col("customer_id").isNotNull() if name.startswith("order_header") else F.lit(False)
        before, named_before = _counts(table, names_customer)
        cleaned.write.mode("overwrite").parquet(aside(name))
        cleaned = spark.read.schema(table.schema).parquet(aside(name))
        after, named_after = _counts(cleaned, names_customer)
        cleaned.write.mode("overwrite").parquet(path(name))
        lake.remove_dir(spark, aside(name))
        report.append((name, before, after, named_before - named_after))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_after bigint, rows_changed bigint")
