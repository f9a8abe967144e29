"""Table sets: extraction by qualified name, and SQL over registered views."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class TableNameCollision(ValueError):
    """Two qualified names map to the same table name."""


def table_name(qualified: str) -> str:
    """``'Sales.SalesOrderHeader'`` -> ``'salesorderheader'``: the lower-cased last segment."""
    return qualified.split(".")[-1].lower()


def extract_tables(spark: SparkSession, qualified_names: list[str],
                   reader: Callable[[str, str], DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Read each configured table and count its rows.

    ``reader(qualified_name, table_name)`` returns the table. Names are
    checked before anything is read; a collision raises. The counts are one
    job: a row-count aggregate per table, unioned.
    """
    names = [table_name(q) for q in qualified_names]
    seen: dict[str, str] = {}
    for q, n in zip(qualified_names, names):
        if n in seen:
            raise TableNameCollision(f"{q!r} and {seen[n]!r} both map to table {n!r}")
        seen[n] = q
    tables = {n: reader(q, n) for q, n in zip(qualified_names, names)}
    counts = None
    for q, n in zip(qualified_names, names):
        c = tables[n].agg(F.lit(n).alias("table_name"), F.lit(q).alias("source"),
                          F.count(F.lit(1)).alias("row_count"))
        counts = c if counts is None else counts.unionByName(c)
    return tables, counts


def register_views(tables: dict[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_over_views(spark: SparkSession, tables: dict[str, DataFrame], sql: str,
                   args: dict | None = None) -> DataFrame:
    """Register ``tables`` as temp views and answer ``sql`` over them (parameters bound, not spliced)."""
    register_views(tables)
    return spark.sql(sql, args=args) if args else spark.sql(sql)


# Revenue, distinct orders and mean line total per category and year, as SQL text over the views.
CATEGORY_YEAR_SQL_TEXT = """
SELECT c.category_name, year(h.order_date) AS year, sum(l.line_total) AS total_revenue,
       count(DISTINCT h.order_id) AS order_count, avg(l.line_total) AS avg_line_total
FROM order_line l
JOIN order_header h ON l.order_id = h.order_id
JOIN product p ON l.product_id = p.product_id
JOIN subcategory s ON p.subcategory_id = s.subcategory_id
JOIN category c ON s.category_id = c.category_id
WHERE h.order_date >= :since
GROUP BY c.category_name, year(h.order_date)
ORDER BY year, total_revenue DESC, c.category_name
"""

EXTRACT_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{q}.{t}' AS source, count(*) AS row_count FROM {t}"
    for q, t in [("sales", "order_header"), ("sales", "order_line"), ("sales", "customer_dim"),
                 ("production", "product"), ("production", "subcategory"), ("production", "category")])
