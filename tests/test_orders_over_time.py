"""Lines as of their own time, snapshot differences, return times and stored percentiles."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, duck_for
from revlake import runs
from revlake.operators import history, percentiles, retention, snapshots


@pytest.mark.parametrize("run, sql", [
    (runs.order_lines_as_of, history.ORDER_LINES_AS_OF_SQL),
    (runs.snapshot_diff, snapshots.SNAPSHOT_DIFF_SQL),
    (runs.time_to_next_order, retention.TIME_TO_NEXT_ORDER_SQL),
])
def test_matches_sql_on_odd_tables(spark, data_root, run, sql):
    assert_matches_sql(run(spark, f"{data_root}/odd"), f"{data_root}/odd", sql)


def test_lines_meet_the_version_of_their_time(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    header = "order_id long, customer_id long, order_date date, status int, total_due int, modified_at timestamp_ntz"
    headers = spark.createDataFrame([(1, 7, None, 1, 10, day(5)), (1, 7, None, 1, 10, day(5))], header)
    changes = spark.createDataFrame([(3, 1, 7, None, 5, 30, day(9)), (2, 1, 7, None, 5, 20, day(9))], "change_id long, " + header)
    times = {1: day(4), 2: day(5), 3: day(8), 4: day(9), 5: day(30)}
    lines = spark.createDataFrame([(i, 1, 0, 0, t) for i, t in times.items()] * 2 + [(6, 2, 0, 0, day(9))],
                                  "line_id long, order_id long, product_id long, line_total int, modified_at timestamp_ntz")
    got = history.order_lines_as_of(lines, headers, changes).orderBy("line_id").collect()
    assert [(r.line_id, r.total_due) for r in got] == [(1, None), (2, 10), (3, 10), (4, 30), (5, 30), (6, None)]


def test_snapshot_differences(spark):
    schema = "id long, a string, b string"
    old = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "same", None), (3, "same", None), (4, "gone", "")], schema)
    new = spark.createDataFrame([(1, "x", None), (2, None, "y"), (3, "same", None), (5, "new", "")], schema)
    diff = lambda a, b: sorted(tuple(r) for r in snapshots.snapshot_diff(a, b, "id").collect())
    assert diff(old, new) == [(1, "changed", ["a", "b"]), (2, "changed", ["a"]), (4, "removed", None), (5, "added", None)]
    assert diff(new, old) == [(1, "changed", ["a", "b"]), (2, "changed", ["a"]), (4, "added", None), (5, "removed", None)]
    assert diff(old, old) == []


def test_open_waits_count_while_they_last(spark):
    """Two customers: one returns after 2 and 3 days, one after 3; waits of 5 and 1 days are open on the 11th."""
    visits = [(1, 1), (1, 3), (1, 3), (1, 6), (2, 7), (2, 10), (None, 4), (3, 11)]
    headers = spark.createDataFrame([(c, dt.date(2024, 1, d)) for c, d in visits], "customer_id long, order_date date")
    got = [tuple(r) for r in retention.time_to_next_order(headers, dt.date(2024, 1, 11)).collect()]
    assert got == [(2, 4, 1, 0.75), (3, 3, 2, pytest.approx(0.25))]


def test_percentiles_of_any_span_are_within_a_hundredth_of_rank(spark, data_root, scratch_dir):
    base = f"{data_root}/sf0.01"
    got = runs.order_value_percentiles(spark, base).collect()
    summaries = percentiles.store_month_summaries(spark.read.parquet(f"{base}/order_header.parquet"), f"{scratch_dir}/months")
    span = percentiles.percentiles_of(summaries.where("year = 2022 or (year = 2023 and month <= 5)")).first()
    orders = duck_for(base).execute("SELECT DISTINCT * FROM order_header").df()
    year, month = orders.order_date.dt.year, orders.order_date.dt.month
    checks = [(r, (year.isna() if r.year is None else year == r.year) & (True if r.month is None else month == r.month)) for r in got]
    checks.append((span, (year == 2022) | ((year == 2023) & (month <= 5))))
    assert len(got) == len({(r.period, r.year, r.month) for r in got}) > 60
    for row, inside in checks:
        amounts = orders.total_due[inside].astype(float)
        assert row.orders == len(amounts)
        for name, share in percentiles.SHARES.items():
            assert (amounts < row[name] - 1e-6).sum() <= (share + 0.01) * len(amounts)
            assert (amounts <= row[name] + 1e-6).sum() >= (share - 0.01) * len(amounts)
