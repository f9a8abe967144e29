"""A small hand-checkable table set with the awkward cases the marts must handle.

Two products share a name, one product has no subcategory, one subcategory
points to a missing category, one line names an unknown product, one line
is an orphan, one order has no lines, one order has no customer and a
negative total, and one month has a zero total.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D


def edge_tables(spark):
    category = spark.createDataFrame(
        [(1, "Tools"), (2, "Garden"), (3, "Unsold")], "category_id bigint, category_name string")
    subcategory = spark.createDataFrame(
        [(10, "Hand", 1), (20, "Soil", 2), (30, "Loose", 99)],
        "subcategory_id bigint, subcategory_name string, category_id bigint")
    product = spark.createDataFrame(
        [(100, "Hammer", 10), (101, "Hammer", 10), (200, "Compost", 20), (300, "Sticker", None),
         (400, "Peg", 30)], "product_id bigint, product_name string, subcategory_id bigint")
    customer_dim = spark.createDataFrame([(7,), (8,), (9,)], "customer_id bigint")
    order_header = spark.createDataFrame(
        [(1, 7, dt.date(2020, 12, 15), D("110")), (2, 8, dt.date(2020, 12, 31), D("110")),
         (3, 7, dt.date(2021, 1, 1), D("0")), (4, 9, dt.date(2021, 3, 10), D("200")),
         (5, None, dt.date(2021, 3, 11), D("-20"))],
        "order_id bigint, customer_id bigint, order_date date, total_due decimal(19,4)")
    order_line = spark.createDataFrame(
        [(1, 1, 100, 2, D("20"), D("40")), (2, 1, 101, 1, D("30"), D("30")), (3, 1, 300, 5, D("2"), D("10")),
         (4, 2, 200, 7, D("10"), D("70")), (5, 3, 400, 1, D("5"), D("5")), (6, 4, 100, 3, D("20"), D("60")),
         (7, 4, 999, 1, D("8"), D("8")), (8, 4, 200, 6, D("10"), D("60")), (9, 6, 100, 1, D("20"), D("20"))],
        "line_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(19,4), "
        "line_total decimal(38,6)")
    return {"category": category, "subcategory": subcategory, "product": product,
            "customer_dim": customer_dim, "order_header": order_header, "order_line": order_line}
