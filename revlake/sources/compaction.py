"""Merging the many small files that streams and frequent appends leave in a partitioned table.

Crowded partitions are copied aside into few files first. Only when the copy
holds as many rows as the table does it replace them. The copy stays until that
is done, so a run that was stopped midway is completed by the next one and no row
is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.sources import lake

TARGET_BYTES = 128 << 20
_APPLIED = "_APPLIED"


def _key(partition_by: list[str]) -> Column:
    """A partition's values as text, also where some are NULL."""
    return F.to_json(F.struct(*partition_by))


def partition_files(table: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows, data files and bytes of each partition, read from file footers alone."""
    files = table.groupBy(*partition_by, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    return files.groupBy(*partition_by).agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))


def _write(rows: DataFrame, files: dict[str, int], path: str, partition_by: list[str], **options: str) -> None:
    """Write the partitions named in ``files``, each in so many files, one task a file."""
    first, plan = 0, []
    for key, n in files.items():
        plan.append((key, first, n))
        first += n
    spark = rows.sparkSession
    tasks = F.broadcast(spark.createDataFrame(plan, "_key string, _first int, _files int"))
    task = (F.col("_first") + F.monotonically_increasing_id() % F.col("_files")).cast("int")
    dealt = rows.withColumn("_key", _key(partition_by)).join(tasks, "_key").withColumn("_task", task)
    with lake.open_partitions(spark, 2):
        (dealt.repartitionById(first, F.col("_task")).drop("_key", "_first", "_files", "_task")
         .write.mode("overwrite").options(**options).partitionBy(*partition_by).parquet(path))


def _counts(table: DataFrame, partition_by: list[str]) -> dict[str, tuple[int, int, int]]:
    """Rows, files and bytes by partition; one short row each."""
    found = partition_files(table, partition_by).select(_key(partition_by).alias("key"), "rows", "files", "bytes")
    return {r["key"]: (r["rows"], r["files"], r["bytes"]) for r in found.collect()}


def _replace(spark: SparkSession, aside: str, path: str, schema: str, partition_by: list[str]) -> None:
    copy = spark.read.schema(schema).parquet(aside)
    files = {key: n for key, (_, n, _) in _counts(copy, partition_by).items()}
    _write(copy, files, path, partition_by, partitionOverwriteMode="dynamic")
    lake.write_text_file(spark, f"{aside}/{_APPLIED}", "")


def compact_table(spark: SparkSession, path: str, partition_by: list[str], target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the small files of the table under ``path``; return its partitions with their rows and files before and after.

    A partition whose data fits ``target_bytes`` becomes one file, a larger one
    files of about that size. Partitions that are so already are left as stored.
    Nothing else may write to the table meanwhile. The copy lies beside the table,
    under its name and ``__compacting``.
    """
    aside = f"{path.rstrip('/')}__compacting"
    table = lambda: spark.read.schema(schema).parquet(path)  # lists the files anew each time
    schema = spark.read.parquet(path).schema
    if lake.exists(spark, f"{aside}/_SUCCESS") and not lake.exists(spark, f"{aside}/{_APPLIED}"):
        _replace(spark, aside, path, spark.read.parquet(aside).schema, partition_by)
        schema = spark.read.parquet(path).schema

    before = _counts(table(), partition_by)
    fitting = lambda size: max(1, -(-size // target_bytes))
    # A tenth of slack keeps files of about the target size from being written again.
    files = {key: fitting(size) for key, (_, n, size) in before.items() if n > 1 and (size <= target_bytes or n > fitting(int(1.1 * size)))}
    if files:
        todo = table().where(_key(partition_by).isin(list(files)))
        while True:
            _write(todo, files, aside, partition_by)
            copied = _counts(spark.read.schema(schema).parquet(aside), partition_by)
            fewer = {key: fitting(size) for key, (_, _, size) in copied.items() if fitting(size) < files[key]}
            if not fewer:  # few large files take less room than many small ones, so fewer may do
                break
            files |= fewer
        if {key: rows for key, (rows, _, _) in copied.items()} != {key: before[key][0] for key in files}:
            raise RuntimeError(f"the copy at {aside} differs from {path} in its rows; the table was left as it is")
        _replace(spark, aside, path, schema, partition_by)
        lake.remove_dir(spark, aside)
    old = spark.createDataFrame([(key, n) for key, (_, n, _) in before.items()], "_key string, files_before bigint")
    return (partition_files(table(), partition_by).withColumn("_key", _key(partition_by)).join(F.broadcast(old), "_key")
            .select(*partition_by, "rows", "files_before", F.col("files").alias("files_after"))
            .orderBy(*[F.asc_nulls_first(c) for c in partition_by]))
