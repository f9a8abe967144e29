"""Marts on a few orders whose results were worked out by hand; order 2 is stored twice."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from revlake.operators import baskets, history, marts
from conftest import assert_same_rows


@pytest.fixture(scope="module")
def t(spark):
    day = dt.date
    second = (2, 8, None, day(2020, 1, 20), 5, True, D("50"))
    headers = spark.createDataFrame(
        [(1, 7, 70, day(2020, 1, 5), 5, False, D("100")), second, second, (3, 7, 70, day(2020, 3, 1), 6, False, D("40")),
         (4, 9, 71, day(2021, 1, 9), 1, False, D("10")), (5, None, None, day(2021, 1, 10), 9, None, D("-10")),
         (6, 8, 71, None, 2, True, D("5"))],
        "order_id bigint, customer_id bigint, sales_person_id bigint, order_date date, status int, online_order boolean, total_due decimal(19,4)")
    lines = spark.createDataFrame(
        [(1, 1, 100, 2, D("60")), (2, 1, 200, 1, D("40")), (3, 2, 100, 1, D("50")), (4, 3, 200, 1, D("0")),
         (5, 3, 300, 1, D("40")), (6, 4, 999, 1, D("10")), (7, 77, 100, 1, D("30"))],
        "line_id bigint, order_id bigint, product_id bigint, quantity int, line_total decimal(38,6)")
    product = spark.createDataFrame(
        [(100, "Hammer", D("12"), 10), (200, "Compost", D("5"), 20), (300, "Sticker", D("1"), None)],
        "product_id bigint, product_name string, standard_cost decimal(19,4), subcategory_id bigint")
    subcategory = spark.createDataFrame([(10, "Hand", 1), (20, "Soil", 2)], "subcategory_id bigint, subcategory_name string, category_id bigint")
    category = spark.createDataFrame([(1, "Tools"), (2, "Garden")], "category_id bigint, category_name string")
    customers = spark.createDataFrame([(7, 1), (8, 2)], "customer_id bigint, territory_id int")
    return {"headers": headers, "lines": lines, "catalogue": (product, subcategory, category), "customers": customers}


def test_territories(t):
    assert_same_rows(marts.sales_by_territory_year(t["headers"], t["customers"]).collect(), [
        (None, 2, 5.0, 1, 1), (2020, 1, 140.0, 2, 1), (2020, 2, 100.0, 2, 1), (2021, None, 0.0, 2, 1)], ordered=True)


def test_channels_of_a_month(t):
    # January 2021 sums to zero, so its shares are unknown; an order without a channel counts as a reseller's.
    assert_same_rows(marts.channel_month(t["headers"]).collect(), [
        (2020, 1, "online", 100.0, 2, 0.5), (2020, 1, "reseller", 100.0, 1, 0.5), (2020, 3, "reseller", 40.0, 1, 1.0),
        (2021, 1, "reseller", 0.0, 2, None)], ordered=True)


def test_order_states_of_a_month(t):
    assert_same_rows(marts.order_status_month(t["headers"]).collect(), [
        (None, None, "open", 1, 5.0), (2020, 1, "shipped", 3, 200.0), (2020, 3, "cancelled", 1, 40.0),
        (2021, 1, "open", 1, 10.0), (2021, 1, "unknown", 1, -10.0)], ordered=True)


def test_margins_count_a_line_once(t):
    # Hammers: 2 + 1 sold for 110 at a cost of 12 each. Compost: 2 sold for 40 at 5 each.
    assert_same_rows(marts.product_margin(t["lines"], t["headers"], *t["catalogue"]).collect(), [
        (100, "Hammer", "Tools", 110.0, 36.0, 74.0, 74 / 110 * 100), (200, "Compost", "Garden", 40.0, 10.0, 30.0, 75.0)], ordered=True)


def test_sales_people(t):
    assert_same_rows(marts.sales_by_person_year(t["headers"]).collect(), [(70, 2020, 140.0, 2, 1), (71, 2021, 10.0, 1, 1)], ordered=True)


def test_cohorts(t):
    january, later = dt.date(2020, 1, 1), dt.date(2021, 1, 1)
    assert_same_rows(marts.customer_cohorts(t["headers"]).collect(), [(january, 0, 2), (january, 2, 1), (later, 0, 1)], ordered=True)


def test_categories_by_channel(t):
    # The order stored twice brings its line twice, as in the sales fact.
    assert_same_rows(marts.category_channel_year(t["lines"], t["headers"], *t["catalogue"]).collect(), [
        (2020, "Garden", "reseller", 40.0, 2), (2020, "Tools", "online", 100.0, 2), (2020, "Tools", "reseller", 60.0, 1)], ordered=True)


def test_products_bought_together(t):
    # Five orders have lines. Hammers are in three of them, compost in two, both in one.
    assert_same_rows(baskets.products_bought_together(t["lines"]).collect(), [
        (100, 200, 1, 3, 2, 1 * 5 / (3 * 2)), (200, 300, 1, 2, 1, 1 * 5 / (2 * 1))])


def test_late_changes(spark):
    at = lambda month, day: dt.datetime(2020, month, day, 12)
    columns = "order_id bigint, order_date date, total_due decimal(19,4), modified_at timestamp_ntz"
    placed = dt.date(2020, 1, 1)
    headers = spark.createDataFrame([(1, placed, D("100"), at(1, 2)), (2, placed, D("30"), at(3, 5))], columns)
    changes = spark.createDataFrame(
        [(10, 1, placed, D("90"), at(1, 20)), (11, 1, placed, D("120"), at(3, 1)), (12, 1, placed, D("115"), at(3, 9)),
         (13, 2, placed, D("25"), at(4, 1))], "change_id bigint, " + columns)
    # In March order 1 moves by +30 and -5, and order 2 appears; its change in April moves -5.
    assert_same_rows(history.late_change_audit(headers, changes).collect(), [(2020, 3, 2, 3, 2, 25.0), (2020, 4, 1, 1, 1, -5.0)], ordered=True)
