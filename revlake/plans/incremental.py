"""Incremental upsert of order header changes into versioned lake snapshots.

Each load writes a new numbered snapshot folder and never touches the one
it reads, so a failed load leaves the previous snapshot readable and a
rerun writes the same rows again. Readers take the highest version whose
``_SUCCESS`` marker exists.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.functions.columns import wall_time
from revlake.operators.marts import sales_by_year
from revlake.operators.sets import upsert_latest
from revlake.sources import lake


@dataclass
class LoadResult:
    path: str
    version: int
    rows: int
    next_cutoff: dt.datetime | None
    snapshot: DataFrame


def default_cutoff(stored: DataFrame) -> dt.datetime | None:
    """Greatest ``modified_at`` already stored (one scalar aggregate)."""
    return stored.agg(F.max("modified_at")).first()[0]


def incoming_changes(changes: DataFrame, cutoff: dt.datetime | None,
                     lookback: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """Changes stamped strictly after ``cutoff - lookback``, as a typed predicate the scan can push down."""
    if cutoff is None:
        return changes
    return changes.where(F.col("modified_at") > wall_time(cutoff - lookback))


def incremental_load(spark: SparkSession, stored: DataFrame, changes: DataFrame, snapshot_root: str,
                     cutoff: dt.datetime | None = None, lookback: dt.timedelta = dt.timedelta(0),
                     stored_unique: bool = False) -> LoadResult:
    """Upsert changes newer than ``cutoff`` into ``stored`` and write the result as a new snapshot.

    The default cut-off is the greatest ``modified_at`` in ``stored``. The
    new snapshot holds one row per ``order_id`` with the stored columns.
    Pass ``stored_unique=True`` when ``stored`` is an earlier snapshot (one
    row per order), so untouched orders are copied without de-duplication.
    """
    if cutoff is None:
        cutoff = default_cutoff(stored)
    merged = upsert_latest(stored, incoming_changes(changes, cutoff, lookback), stored_unique=stored_unique)
    versions = lake.committed_versions(spark, snapshot_root)
    version = (versions[-1] + 1) if versions else 1
    path = lake.version_path(snapshot_root, version)
    rows = lake.counted_write(merged, path)
    snapshot = spark.read.parquet(path)
    return LoadResult(path, version, rows, default_cutoff(snapshot), snapshot)


def refresh_sales_by_year(spark: SparkSession, snapshot: DataFrame, mart_path: str) -> DataFrame:
    """Rewrite the yearly mart from an upserted header snapshot and return the stored mart."""
    lake.counted_write(sales_by_year(snapshot), mart_path)
    return spark.read.parquet(mart_path).orderBy(F.asc_nulls_first("year"))
