"""Streaming jobs: any batch split and a restart give the batch answer, with no double counting."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from revlake.operators import model
from revlake.schema import ORDER_HEADER, ORDER_HEADER_CHANGES, ORDER_LINE
from revlake.sources import lake, parted
from revlake.sources.tables import Tables
from revlake.streaming import jobs
from conftest import assert_matches_sql


def _split(df, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` Parquet files and return their paths."""
    df.repartition(parts).write.mode("overwrite").parquet(folder)
    return sorted(glob.glob(f"{folder}/part-*.parquet"))


def _feed(files: list[str], inbox: str) -> None:
    os.makedirs(inbox, exist_ok=True)
    for f in files:
        shutil.copy(f, inbox)


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_change_feed_upsert_survives_restart(spark, odd, scratch_dir):
    t = Tables(spark, odd)
    files = _split(t.order_header_changes, f"{scratch_dir}/staged", 6)
    inbox, state, cp = f"{scratch_dir}/inbox", f"{scratch_dir}/state", f"{scratch_dir}/cp"
    _feed(files[:2], inbox)
    stream = jobs.read_stream(spark, inbox, ORDER_HEADER_CHANGES, max_files_per_trigger=1)
    jobs.change_feed_stream_upsert(spark, t.order_header, stream, state, cp)
    _feed(files[2:], inbox)
    stream = jobs.read_stream(spark, inbox, ORDER_HEADER_CHANGES, max_files_per_trigger=1)
    final = jobs.change_feed_stream_upsert(spark, t.order_header, stream, state, cp)
    assert_matches_sql(final, odd, jobs.CHANGE_FEED_STREAM_UPSERT_SQL)
    # Replaying every change as a new batch changes nothing.
    for i, f in enumerate(files):
        shutil.copy(f, f"{inbox}/replay-{i}.parquet")
    stream = jobs.read_stream(spark, inbox, ORDER_HEADER_CHANGES)
    replayed = jobs.change_feed_stream_upsert(spark, t.order_header, stream, state, cp)
    assert_matches_sql(replayed, odd, jobs.CHANGE_FEED_STREAM_UPSERT_SQL)


def test_monthly_revenue_restart_does_not_double_count(spark, odd, scratch_dir):
    t = Tables(spark, odd)
    files = _split(t.order_header, f"{scratch_dir}/staged", 5)
    inbox, out, cp = f"{scratch_dir}/inbox", f"{scratch_dir}/out", f"{scratch_dir}/cp"
    _feed(files[:3], inbox)
    jobs.streaming_monthly_revenue(spark, jobs.read_stream(spark, inbox, ORDER_HEADER, max_files_per_trigger=2),
                                   out, cp)
    _feed(files[3:], inbox)
    final = jobs.streaming_monthly_revenue(spark, jobs.read_stream(spark, inbox, ORDER_HEADER), out, cp)
    assert_matches_sql(final, odd, jobs.STREAMING_MONTHLY_REVENUE_SQL)


def test_sales_fact_stream_appends_each_line_once(spark, odd, scratch_dir):
    t = Tables(spark, odd)
    files = _split(t.order_line, f"{scratch_dir}/staged", 4)
    inbox, sink, cp = f"{scratch_dir}/inbox", f"{scratch_dir}/sink", f"{scratch_dir}/cp"
    _feed(files[:1], inbox)
    args = (t.order_header, t.product, t.subcategory, t.category, sink, cp)
    jobs.streaming_sales_fact(spark, jobs.read_stream(spark, inbox, ORDER_LINE), *args)
    _feed(files[1:], inbox)
    final = jobs.streaming_sales_fact(spark, jobs.read_stream(spark, inbox, ORDER_LINE, max_files_per_trigger=1),
                                      *args)
    assert_matches_sql(final, odd, model.SALES_FACT_SQL)


def test_new_checkpoint_over_kept_state_loses_no_change(spark, odd, scratch_dir):
    t = Tables(spark, odd)
    files = _split(t.order_header_changes, f"{scratch_dir}/staged", 4)
    inbox, state = f"{scratch_dir}/inbox", f"{scratch_dir}/state"
    _feed(files[:3], inbox)
    jobs.change_feed_stream_upsert(
        spark, t.order_header, jobs.read_stream(spark, inbox, ORDER_HEADER_CHANGES, max_files_per_trigger=1),
        state, f"{scratch_dir}/cp1")
    # The initial version and the latest two remain, each readable as a whole.
    kept = lake.committed_versions(spark, parted.manifest_root(state))
    assert kept == [0, 2, 3]
    for version in kept:
        rows = parted.read_parts(spark, state, parted.read_manifest(spark, state, version), ORDER_HEADER)
        assert rows.select("order_id").distinct().count() >= t.order_header.select("order_id").distinct().count()
    _feed(files[3:], f"{scratch_dir}/late")
    final = jobs.change_feed_stream_upsert(
        spark, t.order_header, jobs.read_stream(spark, f"{scratch_dir}/late", ORDER_HEADER_CHANGES), state,
        f"{scratch_dir}/cp2")
    assert_matches_sql(final, odd, jobs.CHANGE_FEED_STREAM_UPSERT_SQL)


def test_small_batch_rewrites_only_the_part_of_its_orders(spark, odd, scratch_dir):
    t = Tables(spark, odd)
    state, inbox = f"{scratch_dir}/state", f"{scratch_dir}/inbox"
    order = t.order_header_changes.where("order_id is not null").first().order_id
    one = t.order_header_changes.where(F.col("order_id") == order)
    one.coalesce(1).write.parquet(inbox)
    jobs.change_feed_stream_upsert(spark, t.order_header, jobs.read_stream(spark, inbox, ORDER_HEADER_CHANGES), state, f"{scratch_dir}/cp")
    before, after = (parted.read_manifest(spark, state, v) for v in (0, 1))
    assert len(after) == parted.LEAST_PARTS and len([p for p in after if after[p] != before[p]]) == 1
    assert os.listdir(f"{state}/data/v=000001").count("_SUCCESS") == 1
    assert len([n for n in os.listdir(f"{state}/data/v=000001") if n.startswith("_part=")]) == 1


def test_unfinished_version_is_ignored_and_written_again(spark, odd, scratch_dir):
    t = Tables(spark, odd)
    state, inbox = f"{scratch_dir}/state", f"{scratch_dir}/inbox"
    t.order_header_changes.coalesce(1).write.parquet(inbox)
    empty = t.order_header_changes.limit(0)
    empty.coalesce(1).write.parquet(f"{scratch_dir}/none")
    jobs.change_feed_stream_upsert(spark, t.order_header, jobs.read_stream(spark, f"{scratch_dir}/none", ORDER_HEADER_CHANGES), state, f"{scratch_dir}/cp0")
    latest = lake.committed_versions(spark, parted.manifest_root(state))[-1]
    # A stop after the data and before the manifest leaves files of a version that doesn't exist yet.
    t.order_header.limit(5).write.parquet(f"{state}/data/v={latest + 1:06d}/_part=3")
    final = jobs.change_feed_stream_upsert(spark, t.order_header, jobs.read_stream(spark, inbox, ORDER_HEADER_CHANGES), state, f"{scratch_dir}/cp")
    assert_matches_sql(final, odd, jobs.CHANGE_FEED_STREAM_UPSERT_SQL)
