"""Partition layout: hash repartitioning, partition sizes, coalescing and cached fan-out."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repartition_by_key(df: DataFrame, partitions: int, *keys: str) -> DataFrame:
    """Hash rows into ``partitions`` partitions by ``keys``: every row of one key lands in one partition,
    so a later join or aggregate on the same keys reuses the layout instead of shuffling again."""
    return df.repartition(partitions, *keys)


def partition_sizes(df: DataFrame) -> DataFrame:
    """Rows per partition, as (partition, rows); partitions without rows are absent."""
    return (df.groupBy(F.spark_partition_id().alias("partition"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .orderBy("partition"))


def coalesce_partitions(df: DataFrame, partitions: int) -> DataFrame:
    """Lower the partition count without a shuffle (neighbouring partitions merge)."""
    return df.coalesce(partitions)


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Keep ``df`` for several actions inside the block, then release it.

    Persist the narrow projection the actions share; a lost executor's
    blocks are recomputed from lineage.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()
