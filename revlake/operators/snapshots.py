"""Differences between two stored snapshots of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlake.operators.sets import INCREMENTAL_LOAD_SQL
from revlake.session import sized_broadcast

# One key per row.
CHANGED_KEYS = 2_000_000


def _digest(columns: list[str]) -> Column:
    """A hash of a row. A NULL alone would leave no trace in it, so each column also tells whether it is one."""
    return F.xxhash64(*[part for c in columns for part in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())])


def snapshot_diff(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Keys that were added, removed or changed from ``old`` to ``new``, with the names of the changed columns.

    Both snapshots have the same columns and one version for each ``key``; exact
    copies count once. Only a hash of each row is matched for all keys. Whole rows
    meet only where the hashes differ. NULL equals NULL and nothing else. Rows
    without a key are left out.
    """
    columns = [c for c in old.columns if c != key]
    hashed = lambda df, name: df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(_digest(columns)).alias(name))
    differ = (hashed(old, "_old").join(hashed(new, "_new"), key, "full").where(~F.col("_old").eqNullSafe(F.col("_new")))
              .select(key, F.col("_old").isNull().alias("added"), F.col("_new").isNull().alias("removed")))
    changed = sized_broadcast(differ.where("not added and not removed").select(key), CHANGED_KEYS)
    rows = lambda df, name: df.join(changed, key, "left_semi").select(key, F.struct(*[f"`{c}`" for c in columns]).alias(name)).distinct()
    names = F.array_compact(F.array(*[F.when(~F.col("_a")[c].eqNullSafe(F.col("_b")[c]), F.lit(c)) for c in columns]))
    both = rows(old, "_a").join(rows(new, "_b"), key).select(key, F.lit("changed").alias("change"), names.alias("changed_columns"))
    one = differ.where("added or removed").select(key, F.when(F.col("added"), "added").otherwise("removed").alias("change"),
                                                  F.lit(None).cast("array<string>").alias("changed_columns"))
    return both.unionByName(one)


_HEADER = ("customer_id", "sales_person_id", "order_date", "status", "online_order", "subtotal", "tax_amt", "freight", "total_due", "comment", "modified_at")

SNAPSHOT_DIFF_SQL = f"""
WITH n AS ({INCREMENTAL_LOAD_SQL}), o AS (SELECT DISTINCT * FROM order_header)
SELECT order_id, CASE WHEN o.status IS NULL THEN 'added' WHEN n.status IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN o.status IS NOT NULL AND n.status IS NOT NULL THEN list_filter([
         {", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _HEADER)}], lambda x: x IS NOT NULL) END AS changed_columns
FROM o FULL JOIN n USING (order_id) WHERE {" OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in _HEADER)}
"""
