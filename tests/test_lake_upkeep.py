"""Refreshing and compacting a stored lake, stops midway included."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from edge import edge_tables
from revlake.operators import marts, model
from revlake.plans import refresh
from revlake.session import work_root
from revlake.sources import compaction, lake

CHANGE = "change_id bigint, order_id bigint, customer_id bigint, order_date date, total_due decimal(19,4), modified_at timestamp_ntz"
DAY = dt.datetime(2021, 4, 1)


@pytest.fixture(scope="module")
def tables(spark):
    t = edge_tables(spark)
    return t | {"order_header": t["order_header"].withColumn("modified_at", F.lit(DAY).cast("timestamp_ntz"))}


@pytest.fixture(scope="module")
def changes(spark):
    later = DAY + dt.timedelta(days=1)
    return spark.createDataFrame([
        (1, 4, 9, dt.date(2021, 2, 10), D("210"), later),   # moves from March to February
        (2, 5, None, None, D("-20"), later),                # loses its date, so March is empty
        (3, 6, 8, dt.date(2021, 2, 1), D("20"), later),     # the header that the orphan line lacked
        (4, 1, 7, dt.date(2020, 12, 15), D("999"), DAY),    # not newer than the snapshot
    ], CHANGE)


@pytest.fixture(scope="module")
def first_day(spark, tables):
    base = tempfile.mkdtemp(prefix="revlake-lake-")
    refresh.fill_lake(spark, tables, base)
    return base


@pytest.fixture()
def filled(first_day, scratch_dir):
    """A lake of its own for each test, as it was filled on the first day."""
    return shutil.copytree(first_day, f"{scratch_dir}/lake")


def same(a, b) -> bool:
    a = a.select(b.columns)
    return not a.exceptAll(b).count() and not b.exceptAll(a).count()


def assert_lake_is_whole(spark, base, tables, headers):
    """The stored fact and marts equal those built anew from the headers."""
    store = refresh.RevenueLake(spark, base)
    fact = model.sales_fact(tables["order_line"], headers, tables["product"], tables["subcategory"], tables["category"])
    assert same(spark.read.parquet(store.fact), fact)
    assert same(spark.read.parquet(store.mart("sales_by_year")), marts.sales_by_year(headers))
    assert same(spark.read.parquet(store.mart("sales_by_category_month")), marts.sales_by_category_month(fact))
    assert same(spark.read.parquet(store.mart("top_products")), marts.top_products(fact))


RESTATED = [
    (None, None, 0, 1, D(0), D(-20), D(0), D(0)),
    (2021, 2, 0, 2, D(0), D(230), D(0), D(148)),
    (2021, 3, 2, 0, D(180), D(0), D(128), D(0)),
]


def test_refresh_restates_only_touched_months(spark, tables, changes, filled):
    untouched = f"{filled}/processed/sales_fact/year=2020/month=12"
    files = sorted(os.listdir(untouched))
    assert [tuple(r) for r in refresh.refresh_job(spark, filled, changes, tables).collect()] == RESTATED
    assert sorted(os.listdir(untouched)) == files
    assert_lake_is_whole(spark, filled, tables, refresh.RevenueLake(spark, filled).snapshot(2))
    assert refresh.refresh_job(spark, filled, changes, tables).count() == 0


@pytest.mark.parametrize("step", ["_restated", "replace_months", "store_marts", "finish"])
def test_refresh_continues_after_a_stop(spark, tables, changes, filled, monkeypatch, step):

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(refresh if hasattr(refresh, step) else refresh.RevenueLake, step, stop)
        refresh.refresh_job(spark, filled, changes, tables)
    assert [tuple(r) for r in refresh.refresh_job(spark, filled, changes, tables).collect()] == RESTATED
    assert_lake_is_whole(spark, filled, tables, refresh.RevenueLake(spark, filled).snapshot(2))


@pytest.fixture()
def appended(spark, scratch_dir):
    """Three months, one without a date, in five small files each; every row is stored twice."""
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, 2020).alias("year"), F.when(F.col("id") % 3 > 0, F.col("id") % 3).cast("int").alias("month"))
    path = f"{scratch_dir}/fact"
    rows.unionAll(rows).repartition(5).write.partitionBy("year", "month").parquet(path)
    return path, rows.unionAll(rows)


def files_of(df) -> list[tuple]:
    return [(r.month, r.rows, r.files_before, r.files_after) for r in df.collect()]


def test_small_files_merge_once(spark, appended):
    path, rows = appended
    assert files_of(compaction.compact_table(spark, path, ["year", "month"])) == [(m, 2000, 5, 1) for m in (None, 1, 2)]
    assert same(spark.read.parquet(path), rows)
    stored = sorted(os.walk(path))
    assert files_of(compaction.compact_table(spark, path, ["year", "month"])) == [(m, 2000, 1, 1) for m in (None, 1, 2)]
    assert sorted(os.walk(path)) == stored


def test_large_partitions_keep_several_files(spark, appended):
    path, rows = appended
    first = files_of(compaction.compact_table(spark, path, ["year", "month"], target_bytes=5000))
    assert all(1 < after < 5 for _, _, _, after in first)
    again = files_of(compaction.compact_table(spark, path, ["year", "month"], target_bytes=5000))
    assert [(b, a) for _, _, b, a in again] == [(a, a) for _, _, _, a in first]
    assert same(spark.read.parquet(path), rows)


def test_merging_does_not_sort_whole_partitions(spark, appended, monkeypatch):
    """Each write keeps its files open instead, and the session's setting is as before afterwards."""
    setting, write, seen = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []
    before = spark.conf.get(setting)
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **b: (seen.append(int(spark.conf.get(setting))), write(self, *a, **b))[1])
    compaction.compact_table(spark, appended[0], ["year", "month"])
    assert seen and min(seen) > 0
    assert spark.conf.get(setting) == before


def test_compaction_continues_after_a_stop(spark, appended, monkeypatch):
    path, rows = appended
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(compaction, "_replace", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        compaction.compact_table(spark, path, ["year", "month"])
    assert same(spark.read.parquet(path), rows)
    # The stop came while one month was being replaced: its old files are gone, the new ones not there yet.
    lake.remove_dir(spark, f"{path}/year=2020/month=1")
    assert {after for *_, after in files_of(compaction.compact_table(spark, path, ["year", "month"]))} == {1}
    assert same(spark.read.parquet(path), rows)


def test_replaced_months_are_written_once(spark, tmp_path):
    path = str(tmp_path / "table")
    table = lambda rows: spark.createDataFrame(rows, "n int, year int, month int")
    table([(1, 2024, 1), (2, 2024, 2), (3, None, None), (4, 2024, 3)]).write.partitionBy("year", "month").parquet(path)
    before = sorted(os.listdir(work_root(spark).removeprefix("file:")))
    refresh.replace_months(table([(5, 2024, 1), (6, 2024, 1)]), path, [(2024, 1), (2024, 2), (None, None)])
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(4, 2024, 3), (5, 2024, 1), (6, 2024, 1)]
    refresh.replace_months(table([]), path, [(2024, 1)])
    assert [tuple(r) for r in spark.read.schema("n int, year int, month int").parquet(path).collect()] == [(4, 2024, 3)]
    assert sorted(os.listdir(work_root(spark).removeprefix("file:"))) == before
