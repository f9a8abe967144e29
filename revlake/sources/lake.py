"""Lake storage helpers: zones, versioned snapshot folders, counted writes.

Paths go through Hadoop's FileSystem API, so the same code works on HDFS,
object stores and local disk.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

ZONES = ("raw", "processed", "analytics", "quality")
ANALYTICS_PREFIXES = ("sales_by", "top_")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file (a rendered report page), replacing it."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def zone_for(name: str) -> str:
    """Names starting ``sales_by`` or ``top_`` are analytics marts; everything else is raw."""
    return "analytics" if name.startswith(ANALYTICS_PREFIXES) else "raw"


def zone_path(base: str, zone: str, name: str) -> str:
    return f"{base.rstrip('/')}/{zone}/{name}"


def counted_write(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                  **options) -> int:
    """Replace ``path`` with ``df`` and return the rows counted while writing.

    The count rides along the write as an ``Observation`` (no second pass
    over the data).
    """
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("overwrite").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return int(obs.get["rows"])


@contextmanager
def open_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Within it, a task that writes up to ``most`` partitions keeps a file open for each.

    Otherwise Spark first sorts all rows of the task by partition, in memory.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, most)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


_VERSION = re.compile(r"^v=(\d+)$")


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Snapshot versions under ``root`` whose write finished (``_SUCCESS`` present)."""
    out = []
    for name in list_dir(spark, root):
        m = _VERSION.match(name)
        if m and exists(spark, f"{root.rstrip('/')}/{name}/_SUCCESS"):
            out.append(int(m.group(1)))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:06d}"


def latest_version_path(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return version_path(root, versions[-1]) if versions else None


def remove_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job wrote itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def first_version(spark: SparkSession, root: str, checkpoint: str) -> int:
    """The version under ``root`` that belongs to batch 0 of the stream checkpointed at ``checkpoint``.

    A new checkpoint counts its batches from 0 again, so it continues after
    the versions already there. The number is kept inside the checkpoint
    folder, so that a restart finds it and a replayed batch rewrites its own
    version.
    """
    note = f"{checkpoint.rstrip('/')}/first_version"
    if exists(spark, note):
        return int(spark.read.text(note).first().value)
    versions = committed_versions(spark, root)
    first = versions[-1] + 1 if versions else 1
    write_text_file(spark, note, f"{first}\n")
    return first
