"""Streaming versions of the monthly mart, the sales fact and the header upsert.

All three run with a checkpoint location, so a stopped query resumes where
it left off: the file source remembers which files it has read, the file
sink and the versioned result folders are written once per micro-batch,
and a batch replayed after a crash rewrites the same version instead of
adding rows. ``trigger(availableNow=True)`` processes everything present
and stops, which suits scheduled runs; drop it for a continuous query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlake.functions.columns import month_of, year_of
from revlake.operators.model import FACT_COLUMNS, product_hierarchy
from revlake.operators.sets import upsert_latest
from revlake.sources import lake, parted
from revlake.session import sized_broadcast


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table as a stream, whether ``path`` is a folder of part files or a single file.

    A stream can only watch a folder: for a single file it watches the
    parent and admits that file's name alone.
    """
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    status = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(target)
    if status.isDirectory():
        return read_stream(spark, path, schema)
    folder, _, name = path.rpartition("/")
    return read_stream(spark, folder, schema, name)


def _run(writer, available_now: bool = True) -> None:
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()


def streaming_monthly_revenue(spark: SparkSession, headers: DataFrame, result_root: str,
                              checkpoint: str, available_now: bool = True) -> DataFrame:
    """Running header revenue and order count per (year, month) of a header stream.

    The aggregation state holds one row per month; there is no watermark,
    so rows arriving long after their order date still count in their
    order month. Each micro-batch writes the complete result as a new
    version folder numbered after the batch, so a replayed batch rewrites the
    same version. A new checkpoint starts over and continues the numbering.
    Returns the latest result.
    """
    monthly = (headers.groupBy(year_of("order_date").alias("year"), month_of("order_date").alias("month"))
               .agg(F.sum("total_due").alias("monthly_revenue"), F.count(F.lit(1)).alias("order_count")))

    first = lake.first_version(spark, result_root, checkpoint)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(lake.version_path(result_root, first + batch_id))

    _run(monthly.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", checkpoint), available_now)
    latest = lake.latest_version_path(spark, result_root)
    if latest is None:
        return spark.createDataFrame([], "year int, month int, monthly_revenue decimal(29,4), order_count bigint")
    return spark.read.parquet(latest).orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"))


def streaming_sales_fact(spark: SparkSession, lines: DataFrame, order_header: DataFrame, product: DataFrame,
                         subcategory: DataFrame, category: DataFrame, sink: str, checkpoint: str,
                         available_now: bool = True) -> DataFrame:
    """Append fact rows as order lines arrive, enriched from static headers and the product hierarchy.

    Stream-static joins: lines inner-join headers (a header stored twice
    doubles the line), then left-join the flattened product dimension. The
    Parquet file sink commits each batch once, so a restart neither loses
    nor repeats rows. Returns the sink's rows.
    """
    dim = product_hierarchy(product, subcategory, category).select(
        "product_id", "product_name", "subcategory_name", "category_name")
    heads = order_header.select("order_id", "customer_id", "order_date")
    fact = (lines.select("order_id", "product_id", "quantity", "unit_price", "line_total")
            .join(heads, "order_id")
            .join(sized_broadcast(dim, bound_by=product), "product_id", "left")
            .select(FACT_COLUMNS))
    _run(fact.writeStream.outputMode("append").format("parquet").option("path", sink)
         .option("checkpointLocation", checkpoint), available_now)
    return spark.read.schema(fact.schema).parquet(sink)


STATE_EXTRA = "_change_id"


def change_feed_stream_upsert(spark: SparkSession, initial: DataFrame, changes: DataFrame, state_root: str,
                              checkpoint: str, available_now: bool = True) -> DataFrame:
    """Keep a latest-state table of order headers current from a change stream.

    Version 0 is the initial table (exact copies once), stored in parts by a
    hash of the order id. Each micro-batch merges its changes into the parts
    they fall into and commits the next version; all other parts keep their
    files. Per order the greatest ``modified_at`` wins, then the greatest
    change id, with stored initial rows (no change id) losing ties. The winner
    does not depend on how changes are split into batches or ordered, and
    replays change nothing. A batch re-run after a crash finds its version
    committed and skips it; a new checkpoint over kept state continues after
    the latest version. Of the versions this run writes, the latest two stay.
    Returns the latest state with the header columns.
    """
    columns = initial.columns
    seeded = initial.withColumn(STATE_EXTRA, F.lit(None).cast("bigint"))
    manifests = parted.manifest_root(state_root)
    if not lake.committed_versions(spark, manifests):
        parts = parted.parts_for(initial.count())
        parted.write_parts(seeded.distinct(), state_root, "order_id", 0, dict.fromkeys(range(parts)))

    first = lake.first_version(spark, manifests, checkpoint)
    written: list[int] = []
    replaced: list[str] = []  # written here, and of use only to readers of the version before the latest

    def merge(batch: DataFrame, batch_id: int) -> None:
        target = first + batch_id
        versions = lake.committed_versions(spark, manifests)
        if target in versions:
            return
        before = parted.read_manifest(spark, state_root, max(v for v in versions if v < target))
        batch.persist()
        try:
            touched = [r[0] for r in batch.select(parted.part_of("order_id", len(before))).distinct().collect()]
            current = parted.read_parts(spark, state_root, before, seeded.schema, touched)
            merged = upsert_latest(current, batch, "order_id", stored_unique=True, version_col=STATE_EXTRA)
            after = parted.write_parts(merged, state_root, "order_id", target, before)
        finally:
            batch.unpersist()
        for path in replaced:
            lake.remove_dir(spark, path)
        replaced[:] = [parted.part_path(state_root, p, v) for p, v in before.items() if v in written and after[p] != v]
        written.append(target)
        if len(written) > 2:
            lake.remove_dir(spark, lake.version_path(manifests, written[-3]))

    _run(changes.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), available_now)
    latest = parted.read_manifest(spark, state_root, lake.committed_versions(spark, manifests)[-1])
    return parted.read_parts(spark, state_root, latest, seeded.schema).select(*columns)


# DuckDB statements of the final results, used as independent checks.
STREAMING_MONTHLY_REVENUE_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       sum(total_due) AS monthly_revenue, count(*) AS order_count
FROM order_header GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

CHANGE_FEED_STREAM_UPSERT_SQL = """
WITH s AS (SELECT DISTINCT *, CAST(NULL AS BIGINT) AS cid FROM order_header),
     i AS (SELECT * EXCLUDE (change_id), change_id AS cid FROM order_header_changes),
     u AS (SELECT * FROM s UNION ALL BY NAME SELECT * FROM i),
     r AS (SELECT *, row_number() OVER (PARTITION BY order_id
                                        ORDER BY modified_at DESC, cid DESC NULLS LAST) AS rn FROM u)
SELECT order_id, customer_id, sales_person_id, order_date, status, online_order, subtotal, tax_amt,
       freight, total_due, comment, modified_at
FROM r WHERE rn = 1
"""
