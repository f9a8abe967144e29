"""Session-level helpers: shared work folders and bounded broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A dimension is broadcast only when a bounded count proves it has at most
# this many rows; larger ones fall back to a shuffled sort-merge join.
DEFAULT_BROADCAST_ROWS = 200_000
# Rows of the larger table that one task of a large join gets.
JOIN_TASK_ROWS = 500_000
# Bytes of rows that Spark passes to a Python worker at once.
PYTHON_BATCH_BYTES = 4 << 20
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    Uses the session's ``spark.checkpoint.dir`` (the cluster-wide shared
    folder). Only a local-mode session without one, as in tests, gets a
    fresh local folder; on a cluster a machine-local folder would be lost
    with its executor, so a missing setting is an error there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder for checkpoints and job outputs")
    local = tempfile.mkdtemp(prefix="revlake-work-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the shared work root."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared work root and read it back.

    The written table cuts the lineage: when an executor is lost, later steps
    reread it instead of repeating the work. Its known size also lets Spark
    choose joins by size. The folder stays, because the caller may read the
    result at any later time.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_python_batches(df: DataFrame) -> DataFrame:
    """``df``, after limiting its session's Python batches to ``PYTHON_BATCH_BYTES``.

    Spark otherwise passes 10,000 rows at once. With long texts that is tens of
    megabytes, which executor and worker each hold several times over and keep
    for later stages. A limit that the session already sets stays.
    """
    conf = df.sparkSession.conf
    if _BATCH_LIMIT not in conf.getAll:
        conf.set(_BATCH_LIMIT, PYTHON_BATCH_BYTES)
    return df


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    work_root(spark)


def sized_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                    bound_by: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only if it provably holds <= ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even
    when the side turns out to be large; in that case the join is left to
    Spark (sort-merge, with adaptive skew handling). ``bound_by`` is a
    cheaper frame whose row count bounds ``df``'s (the raw table under a
    de-duplicated or left-joined one), counted instead of ``df``.
    """
    probe = df if bound_by is None else bound_by
    n = probe.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def task_count(df: DataFrame, rows: int) -> int:
    """Tasks that ``df`` fills with about ``rows`` rows each, but at least one for each core."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows))


def dealt_by_key(key: str, large: DataFrame, other: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join on ``key``, dealt by it to tasks of about ``JOIN_TASK_ROWS`` rows of ``large``.

    Spark alone sizes these tasks by compressed bytes, and order rows compress so
    well that a task may get millions of them to sort and group in memory. If
    each core gets no more rows than that anyway, both sides stay as they are.
    """
    tasks = task_count(large, JOIN_TASK_ROWS)
    if tasks <= large.sparkSession.sparkContext.defaultParallelism:
        return large, other
    return large.repartition(tasks, key), other.repartition(tasks, key)


def cluster_settings(input_bytes: int, target_partition_bytes: int = 256 * 1024 * 1024,
                     broadcast_bytes: int = 64 * 1024 * 1024) -> dict[str, str]:
    """Session settings sized for a given input volume, to pass to ``SparkSession.builder.config``.

    The initial shuffle partition count gives each task about
    ``target_partition_bytes`` of input; adaptive execution then coalesces
    small partitions and splits skewed ones at run time.
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.session.timeZone": "UTC",
    }
