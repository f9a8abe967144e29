"""A keyed table stored in parts, where an update rewrites only the parts it touches.

Rows are dealt to parts by a hash of their key. Each version of the table has a
manifest, a small table that names the version in which each part was last
written. A version exists once its manifest is complete, so an update that stops
midway leaves the version before it in place.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlake.sources import lake

# About so many rows make a part when a table is first stored.
PART_ROWS = 1_000_000
LEAST_PARTS = 16
_PART = "_part"

# The version that wrote each part; None while a part has no rows.
Manifest = dict[int, int | None]


def part_of(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def parts_for(rows: int) -> int:
    return max(LEAST_PARTS, -(-rows // PART_ROWS))


def manifest_root(root: str) -> str:
    """Folder of the manifests, one version folder each."""
    return f"{root.rstrip('/')}/manifest"


def part_path(root: str, part: int, version: int) -> str:
    return f"{lake.version_path(f'{root.rstrip('/')}/data', version)}/{_PART}={part}"


def read_manifest(spark: SparkSession, root: str, version: int) -> Manifest:
    rows = spark.read.schema("part int, version bigint").parquet(lake.version_path(manifest_root(root), version)).collect()
    return {r.part: r.version for r in rows}


def read_parts(spark: SparkSession, root: str, manifest: Manifest, schema: T.StructType,
               parts: Iterable[int] | None = None) -> DataFrame:
    """Rows of the given parts, or of the whole table."""
    wanted = manifest if parts is None else parts
    paths = [part_path(root, p, manifest[p]) for p in wanted if manifest[p] is not None]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_parts(rows: DataFrame, root: str, key: str, version: int, before: Manifest) -> Manifest:
    """Commit ``version``: the parts that ``rows`` falls into hold just these rows, all others stay as in ``before``.

    ``rows`` must therefore hold all rows of each part it touches. Each part is
    written by one task. A repeated write of an uncommitted version replaces it.
    """
    spark = rows.sparkSession
    folder = lake.version_path(f"{root.rstrip('/')}/data", version)
    (rows.withColumn(_PART, part_of(key, len(before))).repartition(_PART)
     .write.mode("overwrite").partitionBy(_PART).parquet(folder))
    written = [int(name.partition("=")[2]) for name in lake.list_dir(spark, folder) if name.startswith(f"{_PART}=")]
    after = before | dict.fromkeys(written, version)
    (spark.createDataFrame(list(after.items()), "part int, version bigint").coalesce(1)
     .write.mode("overwrite").parquet(lake.version_path(manifest_root(root), version)))
    return after
