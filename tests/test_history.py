"""Order versions over time, late changes, product pairs and forecasts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from revlake.operators import baskets, forecast, history
from revlake.sources.tables import Tables


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def test_history_reloads_unchanged_and_answers_for_a_moment(spark, base, scratch_dir):
    t = Tables(spark, base)
    first = history.load_history(spark, t.order_header, t.order_header_changes, scratch_dir)
    assert_matches_sql(first.drop("change_id"), base, history.ORDER_HISTORY_SQL)
    again = history.load_history(spark, t.order_header, t.order_header_changes, scratch_dir)
    assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()
    state = history.orders_at(first, dt.datetime(2025, 6, 1))
    assert state.count() == state.select("order_id").distinct().count()
    assert first.where("valid_to IS NULL").count() == first.select("order_id").distinct().count()


def test_late_changes(spark, base):
    t = Tables(spark, base)
    assert_matches_sql(history.late_change_audit(t.order_header, t.order_header_changes), base,
                       history.LATE_CHANGE_AUDIT_SQL)


def test_product_pairs(spark, base):
    assert_matches_sql(baskets.products_bought_together(Tables(spark, base).order_line), base,
                       baskets.PRODUCTS_BOUGHT_TOGETHER_SQL)


def _months(spark, yearly_factor: float, months: int):
    rows = [("Tools", 2020 + i // 12, i % 12 + 1, (100.0 + 10 * (i % 12)) * yearly_factor ** (i // 12))
            for i in range(months)]
    return spark.createDataFrame(rows, "category_name string, year int, month int, v double").select(
        "category_name", "year", "month", F.col("v").cast("decimal(38,6)").alias("total_revenue"))


def test_forecast_repeats_a_steady_year_and_follows_growth(spark):
    steady = forecast.sales_forecast(_months(spark, 1.0, 48)).collect()
    assert [(r.year, r.month) for r in steady] == [(y, m) for y in (2023, 2024) for m in range(1, 13)]
    assert all(r.forecast == pytest.approx(100 + 10 * (r.month - 1)) for r in steady)
    assert all((r.actual is None) == (r.year == 2024) for r in steady)
    growing = forecast.sales_forecast(_months(spark, 1.2, 48)).collect()
    assert all(r.forecast > float(r.last_year) for r in growing)


def test_forecast_needs_two_years_and_accepts_no_rows(spark):
    short = forecast.sales_forecast(_months(spark, 1.0, 30)).collect()
    assert [r.forecast is None for r in short] == [True] * 12 + [False] * 12
    assert forecast.sales_forecast(_months(spark, 1.0, 30).limit(0)).collect() == []
