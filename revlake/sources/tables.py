"""Reading named tables from a folder of Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlake.schema import SCHEMAS


def table_path(base: str, name: str, suffix: str = ".parquet") -> str:
    return f"{base.rstrip('/')}/{name}{suffix}"


def read_table(spark: SparkSession, base: str, name: str, suffix: str = ".parquet") -> DataFrame:
    """Scan one Parquet dataset ``<base>/<name><suffix>``.

    Known entities are read with their declared schema, which skips footer
    inference on the driver; other tables are inferred. Column pruning and
    filters on the returned DataFrame reach the Parquet scan, so callers
    select only what they use.
    """
    path = table_path(base, name, suffix)
    schema = SCHEMAS.get(name)
    return spark.read.schema(schema).parquet(path) if schema is not None else spark.read.parquet(path)


class Tables:
    """Lazy accessor for the tables under one base folder: ``Tables(spark, base).order_line``."""

    def __init__(self, spark: SparkSession, base: str, suffix: str = ".parquet"):
        self.spark = spark
        self.base = base
        self.suffix = suffix

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name, self.suffix)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name, self.suffix)

    def many(self, names) -> dict[str, DataFrame]:
        return {n: self.get(n) for n in names}
