"""Incremental upsert laws: cut-off, look-back, replay, new snapshot folders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from revlake.operators import sets
from revlake.plans import incremental as inc
from revlake.sources import lake

STORED = "order_id bigint, total_due decimal(19,4), modified_at timestamp_ntz"
CHANGES = "change_id bigint, order_id bigint, total_due decimal(19,4), modified_at timestamp_ntz"


def ts(day: int) -> dt.datetime:
    return dt.datetime(2021, 1, day)


def _tables(spark):
    stored = spark.createDataFrame([(1, D("110"), ts(5)), (2, D("50"), ts(10)), (2, D("50"), ts(10))], STORED)
    changes = spark.createDataFrame([(11, 1, D("120"), ts(12)), (12, 2, D("55"), ts(10)),
                                     (13, 3, D("70"), ts(11))], CHANGES)
    return stored, changes


def _totals(df):
    return {r.order_id: float(r.total_due) for r in df.collect()}


def test_cutoff_lookback_and_replay(spark, scratch_dir):
    stored, changes = _tables(spark)
    root = f"{scratch_dir}/snapshots"
    first = inc.incremental_load(spark, stored, changes, root, cutoff=ts(10))
    assert _totals(first.snapshot) == {1: 120.0, 2: 50.0, 3: 70.0}
    assert first.rows == 3 and first.version == 1
    assert first.next_cutoff == ts(12)

    again = inc.incremental_load(spark, first.snapshot, changes, root, cutoff=ts(10))
    assert _totals(again.snapshot) == _totals(first.snapshot)
    assert again.version == 2 and lake.committed_versions(spark, root) == [1, 2]
    assert _totals(spark.read.parquet(first.path)) == {1: 120.0, 2: 50.0, 3: 70.0}

    look_back = inc.incremental_load(spark, stored, changes, f"{scratch_dir}/lb", cutoff=ts(10),
                                     lookback=dt.timedelta(days=1))
    assert _totals(look_back.snapshot)[2] == 55.0


def test_default_cutoff_is_greatest_stored_change(spark, scratch_dir):
    stored, changes = _tables(spark)
    result = inc.incremental_load(spark, stored, changes, f"{scratch_dir}/s")
    assert _totals(result.snapshot) == {1: 120.0, 2: 50.0, 3: 70.0}


def test_incoming_wins_ties_and_greatest_change_id_wins(spark):
    stored = spark.createDataFrame([(1, D("1"), ts(3))], STORED)
    incoming = spark.createDataFrame([(5, 1, D("2"), ts(3)), (9, 1, D("3"), ts(3)), (7, 1, D("4"), ts(3))],
                                     CHANGES)
    assert _totals(sets.upsert_latest(stored, incoming)) == {1: 3.0}


def test_latest_per_key_does_not_depend_on_partitioning(spark):
    changes = spark.createDataFrame(
        [(i, i % 7, D(i), ts(1 + (i * 13) % 5)) for i in range(200)], CHANGES)
    a = {tuple(r) for r in sets.latest_per_key(changes).collect()}
    b = {tuple(r) for r in sets.latest_per_key(changes.repartition(13)).collect()}
    assert a == b and len(a) == 7
    for r in sets.latest_per_key(changes).collect():
        same = [c for c in changes.collect() if c.order_id == r.order_id]
        best = max(same, key=lambda c: (c.modified_at, c.change_id))
        assert r.change_id == best.change_id


def test_feed_rows_in_state_keep_their_rank(spark):
    state = spark.createDataFrame([(1, D("9"), ts(3), 9), (2, D("1"), ts(3), None)],
                                  STORED + ", _change_id bigint")
    incoming = spark.createDataFrame([(5, 1, D("5"), ts(3)), (6, 2, D("6"), ts(3))], CHANGES)
    merged = sets.upsert_latest(state, incoming, stored_unique=True, version_col="_change_id")
    got = {r.order_id: (float(r.total_due), r._change_id) for r in merged.collect()}
    assert got == {1: (9.0, 9), 2: (6.0, 6)}


def test_untouched_stored_copies_collapse(spark):
    stored = spark.createDataFrame([(1, D("1"), ts(1)), (1, D("1"), ts(1)), (2, D("2"), ts(1))], STORED)
    incoming = spark.createDataFrame([(7, 2, D("3"), ts(2))], CHANGES)
    assert sorted(_totals(sets.upsert_latest(stored, incoming)).items()) == [(1, 1.0), (2, 3.0)]
    assert sets.upsert_latest(stored, incoming).count() == 2
