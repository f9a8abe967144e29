"""Tables stored as folders of part files, and cut-offs in other time zones."""

import datetime as dt
import time

import pytest
from conftest import assert_same_rows, rows_of

from revlake import runs
from revlake.plans.incremental import incoming_changes

TABLES = ("order_header", "order_line", "order_header_changes", "product", "subcategory", "category")


@pytest.fixture(scope="module")
def split_tables(spark, data_root, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("split"))
    for name in TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{base}/{name}.parquet")
    return base


@pytest.mark.parametrize("query", ["streaming_monthly_revenue", "streaming_sales_fact", "change_feed_stream_upsert"])
def test_streams_read_every_part_file(spark, data_root, split_tables, query):
    whole = rows_of(getattr(runs, query)(spark, f"{data_root}/sf0.001"))
    assert whole
    assert_same_rows(rows_of(getattr(runs, query)(spark, split_tables)), whole)


def test_cut_off_ignores_the_process_time_zone(spark, data_root, monkeypatch):
    changes = spark.read.parquet(f"{data_root}/sf0.001/order_header_changes.parquet")
    cutoff = dt.datetime(2026, 1, 1)
    expected = changes.where("modified_at > timestamp_ntz'2026-01-01 00:00:00'").count()
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert incoming_changes(changes, cutoff).count() == expected
    finally:
        monkeypatch.undo()
        time.tzset()
