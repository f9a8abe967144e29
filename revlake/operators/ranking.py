"""Distributed positions: how much weight sorts strictly before each row.

A window ``row_number()`` or ``rank()`` partitioned by year, or over all
customers, sends every row of a group to one task. ``position_before``
instead range-partitions the rows across many tasks on (group, order
keys), fixes that partitioning with a reliable checkpoint, numbers rows
inside each range, and adds the running total of the ranges before it
(a table of ``partitions x groups`` rows, broadcast after a size check).
No task ever holds more than one range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlake.session import ensure_checkpoint_dir, sized_broadcast

# Offsets rows are (range id, group keys, running total): a few dozen bytes each.
OFFSET_BROADCAST_ROWS = 2_000_000


def _as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def position_before(df: DataFrame, group_cols: list[str], order_cols: list, weight_col: str,
                    partitions: int | None = None, out_col: str = "_before") -> DataFrame:
    """Add ``out_col`` = sum of ``weight_col`` over rows of the same group sorting strictly before.

    ``(group_cols, order_cols)`` must identify a row uniquely; pre-aggregate
    repeated keys into ``weight_col`` first (which also combines hot keys
    map-side). NULL group values form their own group.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if partitions is None:
        configured = spark.conf.get("spark.sql.shuffle.partitions")
        partitions = int(configured) if configured.isdigit() else spark.sparkContext.defaultParallelism
    orders = [_as_column(c) for c in order_cols]
    ranged = (df.repartitionByRange(partitions, *[F.asc_nulls_first(g) for g in group_cols], *orders)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint())
    local_w = (Window.partitionBy("_pid", *group_cols).orderBy(*orders)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("_local", F.coalesce(F.sum(weight_col).over(local_w), F.lit(0)))
    totals = ranged.groupBy("_pid", *group_cols).agg(F.sum(weight_col).alias("_t"))
    off_w = (Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()).orderBy("_pid") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[F.col(g).alias(f"_o_{g}") for g in group_cols],
                            F.coalesce(F.sum("_t").over(off_w), F.lit(0)).alias("_off"))
    cond = local["_pid"] == offsets["_pid"]
    for g in group_cols:
        cond = cond & local[g].eqNullSafe(offsets[f"_o_{g}"])
    # One small row per (range, group): broadcast up to a few million of them.
    joined = local.join(sized_broadcast(offsets, OFFSET_BROADCAST_ROWS), cond)
    keep = [local[c] for c in df.columns]
    return joined.select(*keep, (offsets["_off"] + local["_local"]).cast("bigint").alias(out_col))
