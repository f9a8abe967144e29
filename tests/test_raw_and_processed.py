"""Clean copies of the source tables, and erasing inactive customers, on small stored tables."""

from __future__ import annotations

import datetime as dt

import pytest

from revlake import runs
from revlake.plans import erasure, processed
from revlake.sources import lake
from conftest import assert_matches_sql, rows_of

OLD, NEW = dt.datetime(2022, 12, 31, 23, 59), dt.datetime(2023, 1, 1)


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_processed_rows_match_sql(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    assert_matches_sql(runs.processed_zone_job(spark, base), base, processed.PROCESSED_ZONE_JOB_SQL)


def test_held_lines_move_once_their_header_arrives(spark, scratch_dir):
    lines = spark.createDataFrame([(1, 1, None), (1, 1, None), (2, 2, -5), (2, 2, -5), (3, 2, 1)], "line_id bigint, order_id bigint, quantity int")
    headers = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b")], "order_id bigint, comment string")
    run = lambda h: {r[0]: r[1:] for r in rows_of(processed.processed_zone_job(spark, {"order_header": h, "order_line": lines}, scratch_dir))}
    read = lambda zone, name: sorted(rows_of(spark.read.parquet(lake.zone_path(scratch_dir, zone, name))), key=str)
    for _ in range(2):
        assert run(headers) == {"order_header": (3, 1, 0, 2), "order_line": (5, 2, 2, 1)}
        assert read("processed", "order_line") == [(1, 1, None)]
        assert read("quality", processed.QUARANTINE) == [(2, 2, -5), (3, 2, 1)]
    assert run(headers.union(spark.createDataFrame([(2, None)], headers.schema)))["order_line"] == (5, 2, 0, 3)
    assert read("quality", processed.QUARANTINE) == []


def export_line(customer: str, account: str, fields: int = 25) -> str:
    return ",".join(["1"] * 9 + [account, customer] + ["x"] * (fields - 11))


@pytest.fixture()
def raw(spark, scratch_dir):
    """Customers 1 and 5 are inactive; 2, 3 and 4 have one recent row each. The lines are made up for the test."""
    lines = [("orders_1.csv", t) for t in (
        export_line("customer_id", "account_number"), export_line(" 1 ", ""), export_line("2", "A2"), export_line("", '"A1"'),
        export_line("5", "zz"), export_line("77", "new"), export_line("2", "A2", 24), export_line("2", '"A2'), "", export_line("3", "A3") + "\r")]
    lines += [("products.csv", "1,2"), ("order_lines_1.csv", export_line("1", "A1")), (None, "1")]
    tables = {
        "customer_dim": spark.createDataFrame([(1, "A1", OLD), (2, "A2", NEW), (3, "A3", OLD), (4, "A4", OLD)],
                                              "customer_id bigint, account_number string, modified_at timestamp_ntz"),
        "order_header": spark.createDataFrame([(10, 1, "call", OLD), (10, 1, "call", OLD), (11, 3, "x", NEW), (12, 5, None, OLD), (13, None, "y", OLD)],
                                              "order_id bigint, customer_id bigint, comment string, modified_at timestamp_ntz"),
        "order_header_changes": spark.createDataFrame([(1, 10, 1, "again", OLD), (2, 14, 4, "z", NEW)],
                                                      "change_id bigint, order_id bigint, customer_id bigint, comment string, modified_at timestamp_ntz"),
        "export_lines": spark.createDataFrame(lines, "file_name string, line string")}
    for name, df in tables.items():
        df.write.parquet(f"{scratch_dir}/{name}")
    return scratch_dir


DONE = {"export_lines": (13, 7, 0), "order_header": (5, 5, 3), "order_header_changes": (2, 2, 1), "customer_dim": (4, 3, 0)}


def state(spark, raw):
    return {n: sorted(rows_of(spark.read.parquet(f"{raw}/{n}")), key=str) for n in erasure.TABLES}


def report(df):
    return {r[0]: r[1:] for r in rows_of(df)}


def test_inactive_customers_are_erased(spark, raw):
    assert report(erasure.erase_inactive_customers(spark, raw)) == DONE
    after = state(spark, raw)
    assert [r[0] for r in after["customer_dim"]] == [2, 3, 4]
    assert [r[:3] for r in after["order_header"]] == [(10, None, None)] * 2 + [(11, 3, "x"), (12, None, None), (13, None, "y")]
    assert [r[:4] for r in after["order_header_changes"]] == [(1, 10, None, None), (2, 14, 4, "z")]
    assert sorted(lake.list_dir(spark, raw)) == sorted(erasure.TABLES)
    again = report(erasure.erase_inactive_customers(spark, raw))
    assert all(before == kept and not changed for before, kept, changed in again.values())
    assert state(spark, raw) == after


@pytest.mark.parametrize("stop_at", range(8))
def test_a_stopped_erasure_is_completed(spark, raw, scratch_dir, monkeypatch, stop_at):
    """Stop before the removal of each copy, or with the table it replaces half written."""
    table, torn = erasure.TABLES[stop_at // 2], stop_at % 2

    def stop(spark, path):
        if path.endswith(f"_erasing_{table}"):
            raise KeyboardInterrupt
        return remove(spark, path)

    remove = lake.remove_dir
    monkeypatch.setattr(lake, "remove_dir", stop)
    with pytest.raises(KeyboardInterrupt):
        erasure.erase_inactive_customers(spark, raw)
    monkeypatch.undo()
    if torn:
        remove(spark, f"{raw}/{table}/_SUCCESS")
    erasure.erase_inactive_customers(spark, raw)
    assert sorted(lake.list_dir(spark, raw)) == sorted(erasure.TABLES)
    kept = state(spark, raw)
    assert {n: len(rows) for n, rows in kept.items()} == {n: after for n, (_, after, _) in DONE.items()}
    assert sum(r[1] is None for r in kept["order_header"]) == 4 and sum(r[2] is None for r in kept["order_header_changes"]) == 1
