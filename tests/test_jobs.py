"""ETL, report and full-run jobs; extraction, zoning, verified writes and bucketed tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from revlake.operators import quality
from revlake.plans import etl, reports
from revlake.schema import SOURCE_TABLES
from revlake.sources import catalog, lake, sinks
from revlake.sources.tables import Tables

RUN = dt.datetime(2026, 1, 1, 12, 0, 0)


@pytest.fixture(scope="module")
def sources(spark, data_root):
    return Tables(spark, f"{data_root}/odd").many(SOURCE_TABLES)


def test_etl_job_writes_counts_and_reruns_without_appending(spark, sources, scratch_dir):
    first = {(r.zone, r.dataset): (r.rows_written, r.rows_read_back)
             for r in etl.etl_job(spark, sources, scratch_dir).collect()}
    assert len(first) == 10
    assert all(w == r for w, r in first.values())
    for name in SOURCE_TABLES:
        assert first[("raw", name)][0] == sources[name].count()
    assert {d for z, d in first if z == "analytics"} == {"sales_by_category_month", "top_products",
                                                          "sales_by_year"}
    second = {(r.zone, r.dataset): (r.rows_written, r.rows_read_back)
              for r in etl.etl_job(spark, sources, scratch_dir).collect()}
    assert second == first


def test_failing_check_stops_etl_after_findings(spark, sources, scratch_dir):
    with pytest.raises(quality.QualityCheckFailed):
        etl.etl_job(spark, sources, scratch_dir, severities={"duplicates": "fail"})
    findings = spark.read.parquet(lake.zone_path(scratch_dir, "quality", "findings"))
    assert findings.where("status = 'fail'").count() > 0
    assert not lake.exists(spark, lake.zone_path(scratch_dir, "analytics", "sales_by_year"))


def test_report_job_runs_in_a_fresh_session(spark, sources, scratch_dir):
    etl.etl_job(spark, sources, f"{scratch_dir}/lake")
    other = spark.newSession()
    manifest = {(r.artifact, r.format): r.rows
                for r in reports.report_job(other, f"{scratch_dir}/lake", f"{scratch_dir}/out", RUN).collect()}
    assert ("sales_by_category_20260101_120000.csv", "csv") in manifest
    assert ("sales_report_20260101_120000.html", "html") in manifest
    assert len(manifest) == 7
    assert os.path.exists(f"{scratch_dir}/out/sales_report_20260101_120000.html")


def test_full_run_unions_both_manifests(spark, sources, scratch_dir):
    out = etl.full_run(spark, sources, f"{scratch_dir}/lake", f"{scratch_dir}/out", RUN).collect()
    jobs = {r.job for r in out}
    assert jobs == {"etl", "report"} and len(out) == 17


def test_full_run_writes_no_report_when_etl_fails(spark, sources, scratch_dir):
    with pytest.raises(quality.QualityCheckFailed):
        etl.full_run(spark, sources, f"{scratch_dir}/lake", f"{scratch_dir}/out", RUN,
                     severities={"nulls": "fail"})
    assert not os.path.exists(f"{scratch_dir}/out")


def test_extract_tables_names_and_collisions(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    tables, counts = catalog.extract_tables(spark, ["Sales.Order_Header", "production.product"],
                                            lambda q, n: t.get(n))
    assert set(tables) == {"order_header", "product"}
    assert {r.table_name: r.source for r in counts.collect()} == {"order_header": "Sales.Order_Header",
                                                                   "product": "production.product"}
    with pytest.raises(catalog.TableNameCollision):
        catalog.extract_tables(spark, ["sales.product", "production.product"], lambda q, n: t.get(n))


def test_publish_zones_rule_and_override(spark, sources, scratch_dir):
    tables = {"order_header": sources["order_header"], "sales_by_x": sources["category"],
              "top_y": sources["category"], "product": sources["product"]}
    zones = {r.name: r.zone for r in sinks.publish_zones(spark, tables, scratch_dir,
                                                         {"product": "processed"}).collect()}
    assert zones == {"order_header": "raw", "sales_by_x": "analytics", "top_y": "analytics",
                     "product": "processed"}
    assert spark.read.parquet(f"{scratch_dir}/analytics/top_y").count() == sources["category"].count()


def test_verified_write_reports_counts(spark, sources, scratch_dir):
    row = sinks.verified_write(spark, sources["order_line"], f"{scratch_dir}/ol").first()
    assert row.ok and row.rows_written == row.rows_read_back == sources["order_line"].count()


def test_bucketed_files_are_named_again_in_a_later_application(spark, sources, scratch_dir):
    path = f"{scratch_dir}/kept"
    sinks.bucketed_table(sources["order_header"], "orders_of_the_day_before", path=path)
    files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    assert len(files) <= 10
    spark.sql("DROP TABLE orders_of_the_day_before")  # an external table's files stay, as when its application ends
    later = sinks.open_bucketed_table(spark, "orders_opened_later", path)
    assert not later.exceptAll(sources["order_header"]).count() and later.count() == sources["order_header"].count()
    grouped = spark.table("orders_opened_later").groupBy("customer_id").count()
    assert "Exchange" not in grouped._jdf.queryExecution().executedPlan().toString()
    assert dict(grouped.collect()) == dict(sources["order_header"].groupBy("customer_id").count().collect())
    assert sinks.open_bucketed_table(spark, "orders_opened_later", path).count() == later.count()


def test_bucketed_table_groups_without_a_shuffle(spark, sources, scratch_dir):
    table = sinks.bucketed_table(sources["order_header"], "orders_bucketed_test", path=f"{scratch_dir}/t1")
    again = sinks.bucketed_table(sources["order_header"], "orders_bucketed_test", path=f"{scratch_dir}/t2")
    assert again.count() == table.count()
    assert table.count() == sources["order_header"].count()
    detail = {r.col_name: r.data_type for r in spark.sql("DESCRIBE EXTENDED orders_bucketed_test").collect()}
    assert detail["Num Buckets"] == "10"
    plan = table.groupBy("customer_id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_sql_over_views_binds_parameters(spark, sources):
    out = catalog.sql_over_views(spark, sources, "SELECT count(*) AS n FROM order_header WHERE order_date >= :d",
                                 {"d": dt.date(2024, 1, 1)})
    expected = sources["order_header"].where("order_date >= DATE'2024-01-01'").count()
    assert out.first().n == expected


def test_fact_lake_partitions_by_month(spark, sources, scratch_dir):
    from revlake.operators import model

    fact = model.sales_fact(sources["order_line"], sources["order_header"], sources["product"],
                            sources["subcategory"], sources["category"])
    summary = {(r.year, r.month): r.rows for r in etl.sales_fact_lake(spark, fact, f"{scratch_dir}/f").collect()}
    assert sum(summary.values()) == fact.count()
    stored = spark.read.parquet(f"{scratch_dir}/f")
    one = stored.where("year = 2023 AND month = 6")
    assert "PartitionFilters" in one._jdf.queryExecution().executedPlan().toString()
    assert one.count() == summary[(2023, 6)] == fact.where("year(order_date) = 2023 AND month(order_date) = 6").count()
    assert stored.where("year IS NULL").count() == summary.get((None, None), 0)
    again = {(r.year, r.month): r.rows for r in etl.sales_fact_lake(spark, fact, f"{scratch_dir}/f").collect()}
    assert again == summary


def test_report_outputs_read_back_equal_their_marts(spark, sources, scratch_dir):
    etl.etl_job(spark, sources, f"{scratch_dir}/lake")
    manifest = reports.report_job(spark, f"{scratch_dir}/lake", f"{scratch_dir}/out", RUN).collect()
    stamp = "20260101_120000"
    for mart in reports.MART_NAMES:
        stored = spark.read.parquet(lake.zone_path(f"{scratch_dir}/lake", "analytics", mart))
        name = f"{reports.EXPORT_NAMES[mart]}_{stamp}"
        as_csv = sinks.read_delimited(spark, f"{scratch_dir}/out/{name}.csv", stored.schema, header=True)
        as_json = spark.read.schema(stored.schema).json(f"{scratch_dir}/out/{name}.json")
        expected = sorted(map(tuple, stored.collect()), key=str)
        assert sorted(map(tuple, as_csv.collect()), key=str) == expected
        assert sorted(map(tuple, as_json.collect()), key=str) == expected
        rows = {r.artifact: r.rows for r in manifest}
        assert rows[f"{name}.csv"] == rows[f"{name}.json"] == len(expected)
