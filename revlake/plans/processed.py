"""The lake's processed zone: clean copies of the source tables for later jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.sources import lake

QUARANTINE = "order_line_without_header"


def processed_zone_job(spark: SparkSession, tables: dict[str, DataFrame], base: str) -> DataFrame:
    """Store each table without repeated rows under ``<base>/processed/<name>``; report the rows per table.

    Lines of ``order_line`` whose order is not in ``order_header`` are held in
    ``<base>/quality/order_line_without_header``. A run replaces both, so the lines
    move to the clean copy as soon as a run finds their header. Rows are never
    changed, nor dropped for what they hold.

    Columns: ``table_name``, ``rows_in``, ``repeats``, ``quarantined`` and ``rows_out``.
    """
    known = tables["order_header"].select("order_id").distinct()
    rows = []
    for name, table in tables.items():
        held = 0
        if name == "order_line":
            # The few orphans are found first, so that only they are compared as whole rows here.
            orphans = table.join(known, "order_id", "left_anti").select(table.columns).distinct()
            held = _replace(spark, orphans, lake.zone_path(base, "quality", QUARANTINE))
            table = table.join(known, "order_id", "left_semi").select(table.columns)
        kept = _replace(spark, table.distinct(), lake.zone_path(base, "processed", name))
        read = tables[name].count()
        rows.append((name, read, read - held - kept, held, kept))
    return spark.createDataFrame(rows, "table_name string, rows_in bigint, repeats bigint, quarantined bigint, rows_out bigint")


def _replace(spark: SparkSession, df: DataFrame, path: str) -> int:
    """Replace the table at ``path``; its rows are counted in the stored files, so that repeated tasks don't count twice."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(F.lit(1)).count()


PROCESSED_ZONE_JOB_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_in,
    (SELECT count(*) FROM {t}) - count(*) AS repeats,
    {'count(*) FILTER (order_id NOT IN (SELECT order_id FROM order_header))' if t == 'order_line' else '0'} AS quarantined,
    {'count(*) FILTER (order_id IN (SELECT order_id FROM order_header))' if t == 'order_line' else 'count(*)'} AS rows_out
    FROM (SELECT DISTINCT * FROM {t})"""
    for t in ["order_header", "order_line", "customer_dim", "product", "subcategory", "category"])
