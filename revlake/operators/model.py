"""Joins that build the line-grain sales fact and its product dimension.

The three small catalogue tables are flattened first (product ->
subcategory -> category), so the large line table meets one dimension in
one join instead of three. That dimension is broadcast only after a bounded
row count proves it small; lines and headers meet in a shuffled sort-merge
join on ``order_id``, in tasks of a bounded number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.session import DEFAULT_BROADCAST_ROWS, dealt_by_key, sized_broadcast

HIERARCHY_COLUMNS = [
    "product_id", "product_name", "subcategory_id", "subcategory_name", "category_id", "category_name",
]

FACT_COLUMNS = [
    "order_id", "customer_id", "order_date", "product_id", "product_name", "subcategory_name",
    "category_name", "quantity", "unit_price", "line_total",
]

# Why a fact row has no category: the first level of the lookup chain that misses.
GAP_UNKNOWN_PRODUCT = "unknown_product"
GAP_NO_SUBCATEGORY = "no_subcategory"
GAP_UNKNOWN_SUBCATEGORY = "unknown_subcategory"
GAP_UNKNOWN_CATEGORY = "unknown_category"


def product_hierarchy(product: DataFrame, subcategory: DataFrame, category: DataFrame,
                      with_gap: bool = False) -> DataFrame:
    """One row per product with its subcategory and category (left lookups).

    A NULL or dangling ``subcategory_id`` leaves subcategory and category
    NULL; a dangling ``category_id`` keeps the id with a NULL name. With
    ``with_gap`` a ``category_gap`` column names the level that missed.
    """
    sub = subcategory.select(
        "subcategory_id", "subcategory_name", F.col("category_id"), F.lit(True).alias("_sub_hit"))
    cat = category.select("category_id", "category_name", F.lit(True).alias("_cat_hit"))
    joined = (product.select("product_id", "product_name", "subcategory_id")
              .join(sub, "subcategory_id", "left")
              .join(cat, "category_id", "left"))
    cols = [F.col(c) for c in HIERARCHY_COLUMNS]
    if with_gap:
        gap = (F.when(F.col("subcategory_id").isNull(), F.lit(GAP_NO_SUBCATEGORY))
               .when(F.col("_sub_hit").isNull(), F.lit(GAP_UNKNOWN_SUBCATEGORY))
               .when(F.col("_cat_hit").isNull(), F.lit(GAP_UNKNOWN_CATEGORY)))
        cols.append(gap.alias("category_gap"))
    return joined.select(cols)


def order_lines_join(order_line: DataFrame, order_header: DataFrame) -> DataFrame:
    """Inner join of lines to headers on ``order_id``; repeats on either side multiply."""
    lines = order_line.select("line_id", "order_id", "product_id", "quantity", "unit_price", "line_total")
    heads = order_header.select("order_id", "customer_id", "order_date", "total_due")
    lines, heads = dealt_by_key("order_id", lines, heads)
    return lines.join(heads, "order_id").select(
        "line_id", "order_id", "product_id", "quantity", "unit_price", "line_total",
        "customer_id", "order_date", "total_due")


def sales_fact(order_line: DataFrame, order_header: DataFrame, product: DataFrame,
               subcategory: DataFrame, category: DataFrame, with_gap: bool = False,
               broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Line-grain fact: each line with its header's customer and date and its product names.

    Lines inner-join headers (orphans and line-less orders drop out; a header
    stored twice doubles its lines), then left-join the flattened product
    dimension (a miss gives NULL names). With ``with_gap`` the reason for a
    missing category is kept as ``category_gap``.
    """
    dim = product_hierarchy(product, subcategory, category, with_gap=with_gap)
    dim_cols = ["product_id", "product_name", "subcategory_name", "category_name"]
    if with_gap:
        dim = dim.select(*dim_cols, "category_gap", F.lit(True).alias("_prod_hit"))
    else:
        dim = dim.select(*dim_cols)
    lines = order_line.select("order_id", "product_id", "quantity", "unit_price", "line_total")
    heads = order_header.select("order_id", "customer_id", "order_date")
    lines, heads = dealt_by_key("order_id", lines, heads)
    fact = (lines.join(heads, "order_id")
            .join(sized_broadcast(dim, broadcast_rows, bound_by=product), "product_id", "left"))
    cols = [F.col(c) for c in FACT_COLUMNS]
    if with_gap:
        cols.append(F.when(F.col("_prod_hit").isNull(), F.lit(GAP_UNKNOWN_PRODUCT))
                    .otherwise(F.col("category_gap")).alias("category_gap"))
    return fact.select(cols)


def orders_with_customer(order_header: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Orders whose customer exists: inner join on ``customer_id`` (keys are unique in the dimension)."""
    customers = customer_dim.select("customer_id")
    return (order_header.select("order_id", "order_date", "total_due", "customer_id")
            .join(customers, "customer_id")
            .select("order_id", "order_date", "total_due", "customer_id"))


def broadcast_enrich(order_line: DataFrame, product: DataFrame, subcategory: DataFrame,
                     category: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Lines with product, subcategory and category names by inner joins, no header join.

    The inner-joined dimension is built from the three catalogue tables and
    broadcast after a bounded size check, so the line table is scanned once
    and never shuffled; a hot product costs nothing extra.
    """
    dim = (product.select("product_id", "product_name", "subcategory_id")
           .join(subcategory.select("subcategory_id", "subcategory_name", "category_id"), "subcategory_id")
           .join(category.select("category_id", "category_name"), "category_id")
           .select("product_id", "product_name", "subcategory_name", "category_name"))
    return (order_line.select("line_id", "order_id", "product_id", "quantity", "line_total")
            .join(sized_broadcast(dim, broadcast_rows, bound_by=product), "product_id")
            .select("line_id", "order_id", "product_id", "product_name", "subcategory_name",
                    "category_name", "quantity", "line_total"))


# DuckDB statements of the same joins, used as independent checks.
SALES_FACT_SQL = """
SELECT h.order_id, h.customer_id, h.order_date, l.product_id, p.product_name,
       s.subcategory_name, c.category_name, l.quantity, l.unit_price, l.line_total
FROM order_line l
JOIN order_header h ON l.order_id = h.order_id
LEFT JOIN product p ON l.product_id = p.product_id
LEFT JOIN subcategory s ON p.subcategory_id = s.subcategory_id
LEFT JOIN category c ON s.category_id = c.category_id
"""

ORDER_LINES_JOIN_SQL = """
SELECT l.line_id, l.order_id, l.product_id, l.quantity, l.unit_price, l.line_total,
       h.customer_id, h.order_date, h.total_due
FROM order_line l JOIN order_header h ON l.order_id = h.order_id
"""

PRODUCT_HIERARCHY_SQL = """
SELECT p.product_id, p.product_name, p.subcategory_id, s.subcategory_name,
       s.category_id, c.category_name
FROM product p
LEFT JOIN subcategory s ON p.subcategory_id = s.subcategory_id
LEFT JOIN category c ON s.category_id = c.category_id
"""

ORDERS_WITH_CUSTOMER_SQL = """
SELECT h.order_id, h.order_date, h.total_due, h.customer_id
FROM order_header h JOIN customer_dim c ON h.customer_id = c.customer_id
"""

BROADCAST_ENRICH_SQL = """
SELECT l.line_id, l.order_id, l.product_id, p.product_name, s.subcategory_name,
       c.category_name, l.quantity, l.line_total
FROM order_line l
JOIN product p ON l.product_id = p.product_id
JOIN subcategory s ON p.subcategory_id = s.subcategory_id
JOIN category c ON s.category_id = c.category_id
"""
