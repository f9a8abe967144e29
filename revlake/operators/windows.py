"""Rankings and period-over-period growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlake.functions.columns import percent_change, year_of
from revlake.operators.marts import monthly_revenue, sales_by_category_month
from revlake.operators.ranking import position_before


def order_rank_in_year(order_header: DataFrame, partitions: int | None = None) -> DataFrame:
    """Number every order within its year by ``total_due`` descending, ties by ``order_id``.

    Copies of a repeated row are grouped first (map-side), numbered as one
    block, and expanded back into consecutive numbers, so the output keeps
    one row per stored row. Numbering is distributed (see ``position_before``)
    rather than a window over a whole year in one task.
    """
    keyed = (order_header
             .select(year_of("order_date").alias("year"), "order_id", "order_date", "total_due")
             .groupBy("year", "order_id", "order_date", "total_due")
             .agg(F.count(F.lit(1)).alias("_n")))
    positioned = position_before(
        keyed, ["year"], [F.desc("total_due"), F.asc("order_id"), F.asc_nulls_first("order_date")],
        "_n", partitions)
    return positioned.select(
        "year", "order_id", "order_date", "total_due",
        F.explode(F.sequence((F.col("_before") + 1).cast("int"),
                             (F.col("_before") + F.col("_n")).cast("int"))).alias("rank"))


def top_customers_per_year(order_header: DataFrame, k: int = 10) -> DataFrame:
    """Each year's ``k`` highest-spending customers; ties share a rank, so a year may list more.

    ``rank() <= k`` lets Spark insert a partial per-group limit before the
    shuffle, so each task forwards at most about ``k`` rows per year.
    """
    spend = (order_header
             .where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
             .groupBy(year_of("order_date").alias("year"), "customer_id")
             .agg(F.sum("total_due").alias("total_spent")))
    w = Window.partitionBy("year").orderBy(F.desc("total_spent"))
    return (spend.withColumn("rank", F.rank().over(w))
            .where(F.col("rank") <= k)
            .select("year", "customer_id", "total_spent", F.col("rank").cast("int").alias("rank")))


def month_over_month(order_header: DataFrame) -> DataFrame:
    """Header revenue change against the previous month that has orders.

    The input is already one row per month, so the single ordered window
    covers a calendar's worth of rows, not the data volume.
    """
    monthly = monthly_revenue(order_header, ordered=False).where(F.col("year").isNotNull() & F.col("month").isNotNull())
    w = Window.orderBy("year", "month")
    return (monthly.withColumn("prev_month_revenue", F.lag("monthly_revenue", 1).over(w))
            .withColumn("mom_growth", percent_change("monthly_revenue", "prev_month_revenue"))
            .orderBy("year", "month"))


def category_month_over_month(fact: DataFrame) -> DataFrame:
    """Line-revenue growth per category against that category's previous month with sales."""
    monthly = (sales_by_category_month(fact, ordered=False)
               .where(F.col("year").isNotNull() & F.col("month").isNotNull())
               .select("category_name", "year", "month", "total_revenue"))
    w = Window.partitionBy("category_name").orderBy("year", "month")
    return (monthly.withColumn("prev_revenue", F.lag("total_revenue", 1).over(w))
            .withColumn("growth_pct", percent_change("total_revenue", "prev_revenue"))
            .orderBy("category_name", "year", "month"))


def product_performance(fact: DataFrame) -> DataFrame:
    """Each product's line revenue with its rank and revenue share inside its category.

    Aggregated to one row per product first; the category windows then span
    a catalogue's worth of rows.
    """
    per_product = (fact.where(F.col("category_name").isNotNull())
                   .groupBy("product_id", "product_name", "category_name")
                   .agg(F.sum("line_total").alias("total_revenue")))
    by_cat = Window.partitionBy("category_name")
    ranked = Window.partitionBy("category_name").orderBy(F.desc("total_revenue"))
    cat_total = F.sum("total_revenue").over(by_cat)
    return per_product.select(
        "product_id", "product_name", "category_name", "total_revenue",
        F.rank().over(ranked).cast("int").alias("category_rank"),
        F.when(cat_total != 0, F.col("total_revenue").cast("double") / cat_total.cast("double"))
        .alias("revenue_share"))


# DuckDB statements, used as independent checks.
ORDER_RANK_IN_YEAR_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, order_id, order_date, total_due,
       CAST(row_number() OVER (PARTITION BY year(order_date)
                               ORDER BY total_due DESC, order_id) AS INTEGER) AS rank
FROM order_header
"""

TOP_CUSTOMERS_PER_YEAR_SQL = """
SELECT * FROM (
  SELECT CAST(year(order_date) AS INTEGER) AS year, customer_id, sum(total_due) AS total_spent,
         CAST(rank() OVER (PARTITION BY year(order_date) ORDER BY sum(total_due) DESC) AS INTEGER) AS rank
  FROM order_header WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
  GROUP BY year(order_date), customer_id) t
WHERE rank <= 10
"""

MONTH_OVER_MONTH_SQL = """
WITH m AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
         sum(total_due) AS monthly_revenue
  FROM order_header WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT year, month, monthly_revenue,
       lag(monthly_revenue) OVER (ORDER BY year, month) AS prev_month_revenue,
       CASE WHEN lag(monthly_revenue) OVER (ORDER BY year, month) <> 0 THEN
         (CAST(monthly_revenue AS DOUBLE) - CAST(lag(monthly_revenue) OVER (ORDER BY year, month) AS DOUBLE))
         / CAST(lag(monthly_revenue) OVER (ORDER BY year, month) AS DOUBLE) * 100 END AS mom_growth
FROM m ORDER BY year, month
"""

PRODUCT_PERFORMANCE_SQL = """
WITH p AS (
  SELECT l.product_id, pr.product_name, c.category_name, sum(l.line_total) AS total_revenue
  FROM order_line l
  JOIN order_header h ON l.order_id = h.order_id
  JOIN product pr ON l.product_id = pr.product_id
  JOIN subcategory s ON pr.subcategory_id = s.subcategory_id
  JOIN category c ON s.category_id = c.category_id
  GROUP BY 1, 2, 3)
SELECT product_id, product_name, category_name, total_revenue,
       CAST(rank() OVER (PARTITION BY category_name ORDER BY total_revenue DESC) AS INTEGER) AS category_rank,
       CASE WHEN sum(total_revenue) OVER (PARTITION BY category_name) <> 0 THEN
         CAST(total_revenue AS DOUBLE) / CAST(sum(total_revenue) OVER (PARTITION BY category_name) AS DOUBLE)
       END AS revenue_share
FROM p
"""

CATEGORY_MONTH_OVER_MONTH_SQL = """
WITH m AS (
  SELECT c.category_name, CAST(year(h.order_date) AS INTEGER) AS year,
         CAST(month(h.order_date) AS INTEGER) AS month, sum(l.line_total) AS total_revenue
  FROM order_line l
  JOIN order_header h ON l.order_id = h.order_id
  JOIN product p ON l.product_id = p.product_id
  JOIN subcategory s ON p.subcategory_id = s.subcategory_id
  JOIN category c ON s.category_id = c.category_id
  WHERE h.order_date IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT category_name, year, month, total_revenue,
       lag(total_revenue) OVER w AS prev_revenue,
       CASE WHEN lag(total_revenue) OVER w <> 0 THEN
         (CAST(total_revenue AS DOUBLE) - CAST(lag(total_revenue) OVER w AS DOUBLE))
         / CAST(lag(total_revenue) OVER w AS DOUBLE) * 100 END AS growth_pct
FROM m WINDOW w AS (PARTITION BY category_name ORDER BY year, month)
ORDER BY category_name, year, month
"""
