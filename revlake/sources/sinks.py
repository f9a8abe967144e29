"""Sinks: CSV, JSON Lines and delimited text exports, verified and zoned lake writes.

Exports render each row to text with JVM-side expressions and write it in
parallel, one file per partition; ``single_file`` funnels only the final
write through one task (for small marts). Every export is read back with
the table's schema, so callers get what a reader of the files would get.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlake.functions.csvtext import quote_csv
from revlake.sources import lake

NTZ_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
JSON_NTZ_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def _row_in_partition() -> Column:
    """Row position inside its partition: the lower 33 bits of ``monotonically_increasing_id``."""
    return F.monotonically_increasing_id() % F.lit(1 << 33)


def text_of(c: Column, dtype: T.DataType) -> Column:
    """Text form of a value: plain decimals at full scale, ISO dates, timestamps
    ``yyyy-MM-dd HH:mm:ss`` with a fraction only when it is non-zero."""
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        frac = F.regexp_replace(F.date_format(c, "SSSSSS"), "0+$", "")
        base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        return F.when(frac == "", base).otherwise(F.concat(base, F.lit("."), frac))
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def delimited_lines(df: DataFrame, sep: str = ",") -> DataFrame:
    """One ``value`` text line per row, fields in column order, CSV-quoted where needed."""
    fields = [quote_csv(text_of(F.col(f.name), f.dataType), sep) for f in df.schema.fields]
    return df.select(F.concat_ws(sep, *fields).alias("value"))


def _header_line(df: DataFrame, sep: str) -> str:
    def q(name: str) -> str:
        needs = any(ch in name for ch in (sep, '"', "\n", "\r")) or name != name.strip() or name == ""
        return '"' + name.replace('"', '""') + '"' if needs else name
    return sep.join(q(f.name) for f in df.schema.fields)


def _write_lines(lines: DataFrame, path: str, header: str | None, single_file: bool) -> int:
    """Write text lines (one file per partition) and return the data rows written.

    A header starts every file. An empty table still gets its header line.
    """
    first = lines.sparkSession.createDataFrame([(header,)], "value string").coalesce(1) if header is not None else None
    obs = Observation()
    lines = lines.observe(obs, F.count(F.lit(1)).alias("rows"))
    if single_file:
        lines = lines.coalesce(1)
    if header is not None:
        # The first row of every partition carries the header line, so each file stands alone.
        lines = lines.select(F.when(_row_in_partition() == 0, F.concat(F.lit(header + "\n"), F.col("value")))
                             .otherwise(F.col("value")).alias("value"))
    lines.write.mode("overwrite").text(path)
    rows = int(obs.get["rows"])
    if not rows and first is not None:
        first.write.mode("overwrite").text(path)
    return rows


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, header: bool,
                   sep: str = ",") -> DataFrame:
    return (spark.read.schema(schema)
            .option("header", header).option("sep", sep).option("quote", '"').option("escape", '"')
            .option("multiLine", True).option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", NTZ_PATTERN).option("timestampFormat", NTZ_PATTERN)
            .option("dateFormat", "yyyy-MM-dd")
            .csv(path))


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write ``df`` as CSV with a header line in every file, replacing ``path``; returns rows written."""
    return _write_lines(delimited_lines(df), path, _header_line(df, ","), single_file)


def csv_export(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write ``df`` as CSV with a header line, replacing ``path``; return it read back."""
    write_csv(df, path, single_file)
    return read_delimited(df.sparkSession, path, df.schema, header=True)


def bulk_delimited_export(df: DataFrame, path: str, sep: str = ",") -> DataFrame:
    """Dump a whole table as delimited text without a header, in parallel; return it read back."""
    _write_lines(delimited_lines(df, sep), path, None, single_file=False)
    return read_delimited(df.sparkSession, path, df.schema, header=False, sep=sep)


def write_json(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write ``df`` as JSON Lines (NULL fields omitted), replacing ``path``; returns rows written."""
    obs = Observation()
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    out = out.repartition(1) if single_file else out
    (out.write.mode("overwrite").option("timestampNTZFormat", JSON_NTZ_PATTERN)
     .option("dateFormat", "yyyy-MM-dd").json(path))
    return int(obs.get["rows"])


def json_export(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write ``df`` as JSON Lines (NULL fields omitted), replacing ``path``; return it read back."""
    write_json(df, path, single_file)
    return (df.sparkSession.read.schema(df.schema).option("timestampNTZFormat", JSON_NTZ_PATTERN)
            .option("dateFormat", "yyyy-MM-dd").option("mode", "FAILFAST").json(path))


def verified_write(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet at ``path`` and compare the rows counted while writing with a read-back count."""
    written = lake.counted_write(df, path)
    read_back = spark.read.parquet(path).count()
    return spark.createDataFrame(
        [(path, written, read_back, written == read_back)],
        "path string, rows_written bigint, rows_read_back bigint, ok boolean")


def raw_snapshot(spark: SparkSession, tables: dict[str, DataFrame], raw_path: str) -> DataFrame:
    """Land each table unchanged as ``<raw_path>/<name>``; returns (table_name, row_count)."""
    rows = [(name, lake.counted_write(df, f"{raw_path.rstrip('/')}/{name}")) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def publish_zones(spark: SparkSession, tables: dict[str, DataFrame], base: str,
                  zones: dict[str, str] | None = None) -> DataFrame:
    """Write each table to ``<base>/<zone>/<name>``; marts (``sales_by*``, ``top_*``) go to analytics.

    Returns (name, zone, row_count); an explicit zone per name overrides the rule.
    """
    zones = zones or {}
    rows = []
    for name, df in tables.items():
        zone = zones.get(name, lake.zone_for(name))
        rows.append((name, zone, lake.counted_write(df, lake.zone_path(base, zone, name))))
    return spark.createDataFrame(rows, "name string, zone string, row_count bigint")


def bucketed_table(df: DataFrame, table: str, buckets: int = 10, by: str = "customer_id",
                   sort_by: str = "order_date", path: str | None = None) -> DataFrame:
    """Save ``df`` as a catalog table bucketed and sorted, replacing it; return the table by name.

    Grouping or joining the table on ``by`` needs no shuffle of it. With
    ``path`` the table's files live there (an external table), so a new
    location per load never collides with files an earlier application
    left in the warehouse folder, and :func:`open_bucketed_table` can name
    them in a later application. Rows are dealt by bucket first, so that a
    task writes one bucket's files and not some of every bucket; a bucket
    with a hot key is split among tasks.
    """
    writer = (df.hint("rebalance", buckets, by).write.mode("overwrite").format("parquet")
              .bucketBy(buckets, by).sortBy(sort_by))
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)


def open_bucketed_table(spark: SparkSession, table: str, path: str, buckets: int = 10, by: str = "customer_id",
                        sort_by: str = "order_date") -> DataFrame:
    """Name the files that :func:`bucketed_table` stored under ``path``, in an application whose catalog lacks the table.

    The layout must be the one they were stored with. No data is read or
    written, and reads by name again need no shuffle on ``by``. A table that
    the catalog already has is returned as it is.
    """
    if not spark.catalog.tableExists(table):
        quoted = lambda name: "`" + name.replace("`", "``") + "`"
        columns = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema.fields)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY ({quoted(by)}) "
                  f"SORTED BY ({quoted(sort_by)}) INTO {int(buckets)} BUCKETS LOCATION :path", args={"path": path})
    return spark.table(table)


# Read-back checks: an export read back equals its table.
CSV_EXPORT_SQL = "SELECT * FROM product"
JSON_EXPORT_SQL = "SELECT * FROM order_header_changes"
BULK_DELIMITED_EXPORT_SQL = "SELECT * FROM order_header"
BUCKETED_ORDERS_TABLE_SQL = "SELECT * FROM order_header"
RAW_SNAPSHOT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ["order_header", "order_line", "customer_dim", "product", "subcategory", "category"])
