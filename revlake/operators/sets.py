"""Filters, set operations and latest-version selection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def high_value_orders(order_header: DataFrame, threshold=10000) -> DataFrame:
    """Headers with ``total_due`` strictly above ``threshold`` (pushed to the Parquet scan)."""
    return order_header.where(F.col("total_due") > F.lit(threshold))


def orders_since(order_header: DataFrame, since: dt.date) -> DataFrame:
    """Headers dated on or after ``since``; NULL dates never qualify."""
    return order_header.where(F.col("order_date") >= F.lit(since))


def in_calendar_year(df: DataFrame, column: str, year: int) -> DataFrame:
    """Rows whose date falls in ``year``, as a half-open range the scan can prune on."""
    c = F.col(column)
    return df.where((c >= F.lit(dt.date(year, 1, 1))) & (c < F.lit(dt.date(year + 1, 1, 1))))


def prefix_filter(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Rows whose text column starts with ``prefix`` (NULL never matches)."""
    return df.where(F.col(column).startswith(prefix))


def project_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select and rename: ``{source_column: new_name}``, in mapping order."""
    return df.select([F.col(src).alias(dst) for src, dst in mapping.items()])


def with_date_parts(df: DataFrame, column: str = "order_date") -> DataFrame:
    """Append calendar ``year`` and ``month`` of a date column."""
    return df.withColumns({"year": F.year(column), "month": F.month(column)})


def multi_key_sort(df: DataFrame, keys: list[tuple[str, str]]) -> DataFrame:
    """Global sort on several keys with mixed directions: ``[("year", "asc"), ("revenue", "desc")]``.

    NULLs sort first ascending and last descending.
    """
    order = [F.asc_nulls_first(c) if d.lower() == "asc" else F.desc_nulls_last(c) for c, d in keys]
    return df.orderBy(*order)


def union_all(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Every stored row and every incoming row, matched by column name; nothing de-duplicated."""
    return stored.unionByName(incoming.select(*stored.columns))


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct whole row (NULL equals NULL). Copies combine map-side."""
    return df.distinct()


def latest_by(df: DataFrame, key: str, version_cols: list[str]) -> DataFrame:
    """Per ``key``, the row with the greatest ``version_cols`` (compared left to right).

    Written as ``max(struct(version..., row))`` per key: a hash aggregate
    that keeps one candidate per key in each task before the shuffle, so a
    key with very many versions never gathers in one task, and the result
    does not depend on row order or partitioning.
    """
    payload = F.struct(*[F.col(c) for c in df.columns]).alias("_row")
    best = df.groupBy(key).agg(F.max(F.struct(*[F.col(c) for c in version_cols], payload)).alias("_best"))
    return best.select([F.col("_best._row")[c].alias(c) for c in df.columns])


def latest_per_key(changes: DataFrame) -> DataFrame:
    """Newest version of each order in a change feed: greatest ``modified_at``, then ``change_id``."""
    return latest_by(changes, "order_id", ["modified_at", "change_id"])


def upsert_latest(stored: DataFrame, incoming: DataFrame, key: str = "order_id",
                  stored_unique: bool = False, version_col: str | None = None) -> DataFrame:
    """Merge incoming versions into stored rows, keeping one row per key.

    Greatest ``modified_at`` wins; on a tie an incoming row beats a stored
    one, and among incoming rows the greatest ``change_id`` wins. Stored
    copies are identical and collapse to one. Output has the stored columns.

    Only the keys that arrive are merged: stored rows are split against the
    incoming keys (broadcast when a bounded count proves them small) into
    untouched rows, passed through without a shuffle, and touched rows,
    merged with the changes. ``stored_unique`` skips de-duplicating the
    untouched rows when the stored side is already one row per key (a
    snapshot). ``version_col`` names a stored column holding the change id
    a stored row came from, so earlier changes keep their rank.
    """
    from revlake.session import sized_broadcast

    cols = [c for c in stored.columns if c != version_col]
    keys = sized_broadcast(incoming.select(key).distinct(), bound_by=incoming)
    untouched = stored.join(keys, key, "left_anti")
    if not stored_unique:
        untouched = untouched.distinct()
    touched = stored.join(keys, key, "left_semi")
    stored_version = F.col(version_col) if version_col else F.lit(None).cast("bigint")
    # A stored row that itself came from the change feed ranks as a change.
    s = touched.select(*cols, stored_version.isNotNull().cast("int").alias("_incoming"),
                       stored_version.alias("_change_id"))
    i = incoming.select(*cols, F.lit(1).alias("_incoming"), F.col("change_id").alias("_change_id"))
    merged = latest_by(s.unionByName(i), key, ["modified_at", "_incoming", "_change_id"])
    if version_col:
        return untouched.select(*cols, version_col).unionByName(
            merged.select(*cols, F.col("_change_id").alias(version_col)))
    return untouched.select(*cols).unionByName(merged.select(*cols))


HIGH_VALUE_ORDERS_SQL = "SELECT * FROM order_header WHERE total_due > 10000"

ORDERS_SINCE_SQL = "SELECT * FROM order_header WHERE order_date >= DATE '2025-01-01'"

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM order_line"

UNION_ALL_SQL = """
SELECT * FROM order_header
UNION ALL BY NAME
SELECT * EXCLUDE (change_id) FROM order_header_changes
"""

LATEST_PER_KEY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC, change_id DESC) AS rn
  FROM order_header_changes) WHERE rn = 1
"""

# Upsert with the default cut-off (greatest stored modified_at) and no look-back.
INCREMENTAL_LOAD_SQL = """
WITH s AS (SELECT DISTINCT *, 0 AS src, CAST(NULL AS BIGINT) AS cid FROM order_header),
     i AS (SELECT * EXCLUDE (change_id), 1 AS src, change_id AS cid FROM order_header_changes
           WHERE modified_at > (SELECT max(modified_at) FROM order_header)),
     u AS (SELECT * FROM s UNION ALL BY NAME SELECT * FROM i),
     r AS (SELECT *, row_number() OVER (PARTITION BY order_id
                                        ORDER BY modified_at DESC, src DESC, cid DESC NULLS LAST) AS rn
           FROM u)
SELECT order_id, customer_id, sales_person_id, order_date, status, online_order, subtotal, tax_amt,
       freight, total_due, comment, modified_at
FROM r WHERE rn = 1
"""

REFRESHED_SALES_BY_YEAR_SQL = f"""
WITH snap AS ({INCREMENTAL_LOAD_SQL})
SELECT CAST(year(order_date) AS INTEGER) AS year, sum(total_due) AS total_revenue,
       CAST(sum(total_due) AS DOUBLE) / count(total_due) AS avg_order_value,
       count(*) AS order_count, count(DISTINCT customer_id) AS unique_customers
FROM snap GROUP BY 1 ORDER BY 1 NULLS FIRST
"""
