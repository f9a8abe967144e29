"""Revenue marts: yearly, monthly and category summaries, top-k reports.

Every mart is a ``groupBy().agg()`` that Spark plans as a partial
(map-side) and a final aggregate, so a hot customer, product or month is
combined before the shuffle. Averages are ``double(sum)/count`` of the
exact decimal sum. Header revenue (``total_due``) and line revenue
(``line_total``) are never mixed: header totals are never summed on the
line-grain fact, where they would repeat once per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlake.functions.columns import mean_double, month_of, year_of
from revlake.operators.model import SALES_FACT_SQL as _FACT_SQL
from revlake.operators.model import product_hierarchy
from revlake.operators.sets import in_calendar_year
from revlake.session import dealt_by_key, sized_broadcast


def _categorised(fact: DataFrame, keep_uncategorised: bool = False) -> DataFrame:
    return fact if keep_uncategorised else fact.where(F.col("category_name").isNotNull())


def sales_by_year(order_header: DataFrame, ordered: bool = True) -> DataFrame:
    """Per calendar year of ``order_date``: revenue, mean order value, orders, distinct customers.

    Rows count as stored (repeats count each time); a NULL customer counts
    as an order but not as a customer; NULL dates form one NULL-year row.
    ``ordered=False`` skips the final sort when the mart feeds another step.
    """
    out = (order_header
           .groupBy(year_of("order_date").alias("year"))
           .agg(F.sum("total_due").alias("total_revenue"),
                mean_double("total_due").alias("avg_order_value"),
                F.count(F.lit(1)).alias("order_count"),
                F.count_distinct("customer_id").alias("unique_customers")))
    return out.orderBy(F.asc_nulls_first("year")) if ordered else out


def sales_by_category_month(fact: DataFrame, keep_uncategorised: bool = False,
                            ordered: bool = True) -> DataFrame:
    """Flagship mart: line revenue, line count, mean line total and quantity per year, month, category."""
    out = (_categorised(fact, keep_uncategorised)
           .groupBy(year_of("order_date").alias("year"), month_of("order_date").alias("month"),
                    "category_name")
           .agg(F.sum("line_total").alias("total_revenue"),
                F.count(F.lit(1)).alias("order_line_count"),
                mean_double("line_total").alias("avg_line_total"),
                F.sum("quantity").cast("bigint").alias("total_quantity")))
    if not ordered:
        return out
    return out.orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"),
                       F.desc("total_revenue"), F.asc("category_name"))


def sales_by_category_year(fact: DataFrame, keep_uncategorised: bool = False) -> DataFrame:
    """The category mart at a yearly grain."""
    return (_categorised(fact, keep_uncategorised)
            .groupBy(year_of("order_date").alias("year"), "category_name")
            .agg(F.sum("line_total").alias("total_revenue"),
                 F.count(F.lit(1)).alias("order_line_count"),
                 mean_double("line_total").alias("avg_line_total"))
            .orderBy(F.asc_nulls_first("year"), F.desc("total_revenue"), F.asc("category_name")))


def category_year_orders(fact: DataFrame) -> DataFrame:
    """Per category and year: line revenue, distinct orders, mean line total."""
    return (_categorised(fact)
            .groupBy("category_name", year_of("order_date").alias("year"))
            .agg(F.sum("line_total").alias("total_revenue"),
                 F.count_distinct("order_id").alias("order_count"),
                 mean_double("line_total").alias("avg_line_total"))
            .orderBy(F.asc_nulls_first("year"), F.desc("total_revenue"), F.asc("category_name")))


def category_year_all(order_line: DataFrame, order_header: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Line revenue by category and year, keeping the NULL category but not unknown products.

    ``hierarchy`` is the flattened product dimension (one row per product),
    inner-joined so lines of products missing from the catalogue drop out.
    """
    lines = order_line.select("order_id", "product_id", "line_total")
    heads = order_header.select("order_id", "order_date")
    dim = sized_broadcast(hierarchy.select("product_id", "category_name"))
    lines, heads = dealt_by_key("order_id", lines, heads)
    return (lines.join(heads, "order_id").join(dim, "product_id")
            .groupBy("category_name", year_of("order_date").alias("year"))
            .agg(F.sum("line_total").alias("total_revenue")))


def monthly_revenue(order_header: DataFrame, ordered: bool = True) -> DataFrame:
    """Header revenue per calendar month that has orders; NULL dates form one row."""
    out = (order_header
           .groupBy(year_of("order_date").alias("year"), month_of("order_date").alias("month"))
           .agg(F.sum("total_due").alias("monthly_revenue")))
    return out.orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month")) if ordered else out


def revenue_totals(order_header: DataFrame, year: int | None = None) -> DataFrame:
    """Sum, count and mean of order totals, overall or for one calendar year (one row)."""
    rows = order_header
    if year is not None:
        rows = in_calendar_year(rows, "order_date", year)
    return rows.agg(F.lit(year).cast("int").alias("year"),
                    F.sum("total_due").alias("revenue"),
                    F.count(F.lit(1)).alias("order_count"),
                    mean_double("total_due").alias("avg_total_due"))


def executive_summary(order_header: DataFrame) -> DataFrame:
    """Four headline figures, as rolled up from the yearly mart and as true totals (one row).

    ``peak_year_customers`` (busiest year's distinct customers) and
    ``mean_yearly_order_value`` (unweighted mean of yearly means) are the
    roll-ups the report historically showed; ``unique_customers`` and
    ``avg_order_value`` are the true all-time figures. NULL becomes 0.
    """
    yearly = sales_by_year(order_header, ordered=False)
    rolled = yearly.agg(F.sum("total_revenue").cast("double").alias("total_revenue"),
                        F.sum("order_count").alias("total_orders"),
                        F.max("unique_customers").alias("peak_year_customers"),
                        F.avg("avg_order_value").alias("mean_yearly_order_value"))
    direct = order_header.agg(F.count_distinct("customer_id").alias("unique_customers"),
                              mean_double("total_due").alias("avg_order_value"))
    # Two one-row aggregates, combined by stacking and taking each column's value.
    both = rolled.unionByName(direct, allowMissingColumns=True)
    names = ["total_revenue", "total_orders", "peak_year_customers", "mean_yearly_order_value",
             "unique_customers", "avg_order_value"]
    zeros = {"total_revenue": 0.0, "total_orders": 0, "peak_year_customers": 0,
             "mean_yearly_order_value": 0.0, "unique_customers": 0, "avg_order_value": 0.0}
    return both.agg(*[F.coalesce(F.max(n), F.lit(zeros[n])).alias(n) for n in names]).select(
        F.col("total_revenue").cast("double"), F.col("total_orders").cast("bigint"),
        F.col("peak_year_customers").cast("bigint"), F.col("mean_yearly_order_value").cast("double"),
        F.col("unique_customers").cast("bigint"), F.col("avg_order_value").cast("double"))


def product_month_sums(fact: DataFrame) -> DataFrame:
    """Categorised line sums and counts per year, month, category and product name.

    A small table from which both line marts follow exactly, so one job joins
    lines and headers once.
    """
    return (_categorised(fact)
            .groupBy(year_of("order_date").alias("year"), month_of("order_date").alias("month"),
                     "category_name", "product_name")
            .agg(F.sum("line_total").alias("revenue"), F.count("line_total").alias("revenue_lines"),
                 F.sum("unit_price").alias("prices"), F.count("unit_price").alias("price_lines"),
                 F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("lines")))


def _mean_of_sums(total: str, count: str) -> Column:
    return F.try_divide(F.sum(total).cast("double"), F.sum(count))


def category_months_from_sums(sums: DataFrame) -> DataFrame:
    """``sales_by_category_month`` from stored ``product_month_sums``."""
    return (sums.groupBy("year", "month", "category_name")
            .agg(F.sum("revenue").alias("total_revenue"), F.sum("lines").alias("order_line_count"),
                 _mean_of_sums("revenue", "revenue_lines").alias("avg_line_total"),
                 F.sum("quantity").alias("total_quantity"))
            .orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"),
                     F.desc("total_revenue"), F.asc("category_name")))


def top_products_from_sums(sums: DataFrame, k: int = 50) -> DataFrame:
    """``top_products`` from stored ``product_month_sums``."""
    return (sums.groupBy("product_name", "category_name")
            .agg(F.sum("revenue").alias("total_revenue"), F.sum("quantity").alias("total_quantity"),
                 F.sum("lines").alias("order_line_count"),
                 _mean_of_sums("prices", "price_lines").alias("avg_unit_price"))
            .orderBy(F.desc("total_revenue"), F.asc("product_name"), F.asc("category_name"))
            .limit(k))


def top_products(fact: DataFrame, k: int = 50) -> DataFrame:
    """Top ``k`` (product name, category) groups by line revenue; ties by name, then category.

    Products sharing an exact name and category merge. ``orderBy().limit()``
    plans as a bounded per-partition top-k (TakeOrderedAndProject).
    """
    return (_categorised(fact)
            .groupBy("product_name", "category_name")
            .agg(F.sum("line_total").alias("total_revenue"),
                 F.sum("quantity").cast("bigint").alias("total_quantity"),
                 F.count(F.lit(1)).alias("order_line_count"),
                 mean_double("unit_price").alias("avg_unit_price"))
            .orderBy(F.desc("total_revenue"), F.asc("product_name"), F.asc("category_name"))
            .limit(k))


def top_customers(order_header: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the greatest header spend; ties by customer id."""
    return (order_header.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.sum("total_due").alias("total_spent"), F.count(F.lit(1)).alias("order_count"))
            .orderBy(F.desc("total_spent"), F.asc("customer_id"))
            .limit(k))


def limit_rows(df: DataFrame, n: int = 10, keys: list[str] | None = None) -> DataFrame:
    """First ``n`` rows in a stated order (default: every column ascending, NULL first)."""
    keys = keys or df.columns
    return df.orderBy(*[F.asc_nulls_first(k) for k in keys]).limit(n)


def uncategorised_sales(fact_with_gap: DataFrame) -> DataFrame:
    """Line revenue the category marts drop, per year, month and reason."""
    return (fact_with_gap.where(F.col("category_name").isNull())
            .groupBy(year_of("order_date").alias("year"), month_of("order_date").alias("month"),
                     F.col("category_gap").alias("reason"))
            .agg(F.count(F.lit(1)).alias("line_count"), F.sum("line_total").alias("revenue"))
            .orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"), "reason"))


def approx_unique_customers_by_year(order_header: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog sketch estimate of distinct customers per year.

    With ``lg_config_k = 14`` (16,384 buckets) the relative standard error is
    about 0.8%, so a 5% error is a six-sigma event; small counts are kept
    exactly in the sketch's list mode. Sketches merge map-side as compact
    binary buffers, so no customer ids are shuffled. The set of years is exact.
    """
    return (order_header.groupBy(year_of("order_date").alias("year"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k))
                 .alias("approx_unique_customers"))
            .orderBy(F.asc_nulls_first("year")))


def revenue_reconciliation(order_header: DataFrame, order_line: DataFrame,
                           tolerance: str = "0.01") -> DataFrame:
    """Header subtotals against line revenue per month, with the count of mismatched orders.

    Exact copies count once on both sides; orphan lines are left out. Rows
    with equal keys (``order_id``, ``line_id``) are copies, so de-duplicating
    the narrow projection that includes the key equals de-duplicating whole
    rows while shuffling only a few columns. Line sums are aggregated per
    order before they meet the headers, so the join is order-to-order.
    """
    orders = (order_header.where(F.col("order_date").isNotNull())
              .select("order_id", "order_date", "subtotal").distinct())
    line_sums = (order_line.select("line_id", "order_id", "line_total").distinct()
                 .groupBy("order_id").agg(F.sum("line_total").alias("line_sum")))
    per_order = (orders.join(line_sums, "order_id", "left")
                 .withColumn("line_sum", F.coalesce("line_sum", F.lit(0).cast("decimal(38,6)"))))
    return (per_order
            .groupBy(year_of("order_date").alias("year"), month_of("order_date").alias("month"))
            .agg(F.sum("subtotal").alias("header_subtotal"),
                 F.sum("line_sum").alias("line_revenue"),
                 F.count_if(F.abs(F.col("subtotal") - F.col("line_sum")) > F.lit(tolerance).cast("decimal(10,2)"))
                 .alias("orders_mismatched"))
            .select("year", "month", "header_subtotal", "line_revenue",
                    (F.col("header_subtotal") - F.col("line_revenue")).cast("decimal(38,6)").alias("difference"),
                    "orders_mismatched")
            .orderBy("year", "month"))


STATUS_OPEN_MAX = 4
STATUS_SHIPPED = 5
STATUS_CANCELLED = 6


def order_status_label(status) -> Column:
    """Status code as a label: 1-4 open, 5 shipped, 6 cancelled, anything else unknown."""
    c = F.col(status) if isinstance(status, str) else status
    return (F.when(c.between(1, STATUS_OPEN_MAX), F.lit("open"))
            .when(c == STATUS_SHIPPED, F.lit("shipped"))
            .when(c == STATUS_CANCELLED, F.lit("cancelled"))
            .otherwise(F.lit("unknown")))


def sales_by_territory_year(order_header: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Header revenue, orders and distinct customers per customer territory and year.

    Headers left-join the customer dimension, so orders of a NULL or unknown
    customer stay, under a NULL territory, and the totals reconcile with the
    yearly mart. The dimension is broadcast only when a bounded count proves
    it small; otherwise the join shuffles and adaptive execution splits the
    hot reseller's partition.
    """
    customers = customer_dim.select("customer_id", "territory_id")
    joined = order_header.select("customer_id", "order_date", "total_due").join(
        sized_broadcast(customers), "customer_id", "left")
    return (joined.groupBy(year_of("order_date").alias("year"), "territory_id")
            .agg(F.sum("total_due").alias("total_revenue"),
                 F.count(F.lit(1)).alias("order_count"),
                 F.count_distinct("customer_id").alias("unique_customers"))
            .orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("territory_id")))


def channel_month(order_header: DataFrame) -> DataFrame:
    """Header revenue and orders per month and sales channel (online or reseller), with revenue share.

    The share window spans the two channel rows of one month.
    """
    channel = F.when(F.col("online_order"), F.lit("online")).otherwise(F.lit("reseller"))
    per = (order_header.where(F.col("order_date").isNotNull())
           .groupBy(year_of("order_date").alias("year"), month_of("order_date").alias("month"),
                    channel.alias("channel"))
           .agg(F.sum("total_due").alias("revenue"), F.count(F.lit(1)).alias("order_count")))
    month_total = F.sum("revenue").over(Window.partitionBy("year", "month"))
    return (per.withColumn("revenue_share", F.when(month_total != 0,
                                                   F.col("revenue").cast("double") / month_total.cast("double")))
            .orderBy("year", "month", "channel"))


def order_status_month(order_header: DataFrame) -> DataFrame:
    """Orders and header revenue per month and status label (open, shipped, cancelled).

    Shows how much booked revenue sits in open or cancelled orders, which the
    yearly and monthly marts count as stored.
    """
    return (order_header
            .groupBy(year_of("order_date").alias("year"), month_of("order_date").alias("month"),
                     order_status_label("status").alias("status"))
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_due").alias("revenue"))
            .orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"), "status"))


def product_margin(order_line: DataFrame, order_header: DataFrame, product: DataFrame,
                   subcategory: DataFrame, category: DataFrame) -> DataFrame:
    """Line revenue, standard cost and margin per product and category.

    cost = quantity x the product's standard cost; margin = revenue - cost;
    margin_pct = margin / revenue x 100 (NULL when revenue is 0). Lines of
    products missing from the catalogue have no cost and are left out, as
    are uncategorised products. A header stored twice counts a line once.
    """
    dim = product_hierarchy(product, subcategory, category).join(
        product.select("product_id", "standard_cost"), "product_id")
    lines = order_line.select("order_id", "product_id", "quantity", "line_total")
    heads = order_header.select("order_id")
    lines, heads = dealt_by_key("order_id", lines, heads)
    costed = (lines.join(heads, "order_id", "left_semi")
              .join(sized_broadcast(dim.select("product_id", "product_name", "category_name", "standard_cost"),
                                    bound_by=product), "product_id")
              .where(F.col("category_name").isNotNull()))
    out = (costed.groupBy("product_id", "product_name", "category_name")
           .agg(F.sum("line_total").alias("revenue"),
                F.sum(F.col("quantity") * F.col("standard_cost")).alias("cost")))
    return (out.withColumn("margin", (F.col("revenue") - F.col("cost")).cast("decimal(38,6)"))
            .withColumn("margin_pct", F.when(F.col("revenue") != 0, F.col("margin").cast("double")
                                             / F.col("revenue").cast("double") * 100.0))
            .orderBy(F.desc("margin"), "product_id"))


def sales_by_person_year(order_header: DataFrame) -> DataFrame:
    """Reseller header revenue, orders and distinct customers per sales person and year.

    Orders without a sales person (online orders) and without a date are
    left out.
    """
    return (order_header
            .where(F.col("sales_person_id").isNotNull() & F.col("order_date").isNotNull())
            .groupBy("sales_person_id", year_of("order_date").alias("year"))
            .agg(F.sum("total_due").alias("total_revenue"),
                 F.count(F.lit(1)).alias("order_count"),
                 F.count_distinct("customer_id").alias("unique_customers"))
            .orderBy("sales_person_id", "year"))


def customer_cohorts(order_header: DataFrame) -> DataFrame:
    """Customer retention by first-order month: active customers per cohort and months since.

    A customer's cohort is the month of their first order; a customer is
    active in a month when they ordered in it. Both steps are aggregates
    (per customer, then per customer and month), joined on customer id.
    """
    orders = (order_header.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_id", F.trunc("order_date", "month").alias("month")))
    active = orders.distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    joined = active.join(first, "customer_id")
    return (joined.groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_since"))
            .agg(F.count(F.lit(1)).alias("active_customers"))
            .orderBy("cohort", "months_since"))


def category_channel_year(order_line: DataFrame, order_header: DataFrame, product: DataFrame,
                          subcategory: DataFrame, category: DataFrame) -> DataFrame:
    """Line revenue and lines per year, category and channel (online or reseller).

    Lines meet their headers for the date and channel, then the flattened
    product dimension (broadcast after a bounded count); uncategorised
    lines are left out, as in the category marts.
    """
    dim = product_hierarchy(product, subcategory, category).select("product_id", "category_name")
    channel = F.when(F.col("online_order"), F.lit("online")).otherwise(F.lit("reseller"))
    lines = order_line.select("order_id", "product_id", "line_total")
    heads = order_header.select("order_id", "order_date", "online_order")
    lines, heads = dealt_by_key("order_id", lines, heads)
    joined = (lines.join(heads, "order_id")
              .join(sized_broadcast(dim, bound_by=product), "product_id")
              .where(F.col("category_name").isNotNull()))
    return (joined.groupBy(year_of("order_date").alias("year"), "category_name", channel.alias("channel"))
            .agg(F.sum("line_total").alias("total_revenue"), F.count(F.lit(1)).alias("order_line_count"))
            .orderBy(F.asc_nulls_first("year"), "category_name", "channel"))


# DuckDB statements of the marts, used as independent checks.
SALES_BY_YEAR_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, sum(total_due) AS total_revenue,
       CAST(sum(total_due) AS DOUBLE) / count(total_due) AS avg_order_value,
       count(*) AS order_count, count(DISTINCT customer_id) AS unique_customers
FROM order_header GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

SALES_BY_CATEGORY_MONTH_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       category_name, sum(line_total) AS total_revenue, count(*) AS order_line_count,
       CAST(sum(line_total) AS DOUBLE) / count(line_total) AS avg_line_total,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM ({fact}) f WHERE category_name IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 4 DESC, 3
"""

SALES_BY_CATEGORY_YEAR_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, category_name, sum(line_total) AS total_revenue,
       count(*) AS order_line_count, CAST(sum(line_total) AS DOUBLE) / count(line_total) AS avg_line_total
FROM ({fact}) f WHERE category_name IS NOT NULL
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 3 DESC, 2
"""

CATEGORY_YEAR_ORDERS_SQL = """
SELECT category_name, CAST(year(order_date) AS INTEGER) AS year, sum(line_total) AS total_revenue,
       count(DISTINCT order_id) AS order_count,
       CAST(sum(line_total) AS DOUBLE) / count(line_total) AS avg_line_total
FROM ({fact}) f WHERE category_name IS NOT NULL
GROUP BY 1, 2 ORDER BY 2 NULLS FIRST, 3 DESC, 1
"""

CATEGORY_YEAR_ALL_SQL = """
SELECT c.category_name, CAST(year(h.order_date) AS INTEGER) AS year, sum(l.line_total) AS total_revenue
FROM order_line l
JOIN order_header h ON l.order_id = h.order_id
JOIN product p ON l.product_id = p.product_id
LEFT JOIN subcategory s ON p.subcategory_id = s.subcategory_id
LEFT JOIN category c ON s.category_id = c.category_id
GROUP BY 1, 2
"""

MONTHLY_REVENUE_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       sum(total_due) AS monthly_revenue
FROM order_header GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

REVENUE_TOTALS_SQL = """
SELECT CAST(NULL AS INTEGER) AS year, sum(total_due) AS revenue, count(*) AS order_count,
       CAST(sum(total_due) AS DOUBLE) / count(total_due) AS avg_total_due
FROM order_header
UNION ALL
SELECT 2024, sum(total_due), count(*), CAST(sum(total_due) AS DOUBLE) / count(total_due)
FROM order_header WHERE year(order_date) = 2024
"""

EXECUTIVE_SUMMARY_SQL = """
WITH y AS (
  SELECT year(order_date) AS yr, sum(total_due) AS rev, count(*) AS n,
         count(DISTINCT customer_id) AS uc, CAST(sum(total_due) AS DOUBLE) / count(total_due) AS aov
  FROM order_header GROUP BY 1)
SELECT coalesce(CAST(sum(rev) AS DOUBLE), 0) AS total_revenue,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS total_orders,
       CAST(coalesce(max(uc), 0) AS BIGINT) AS peak_year_customers,
       coalesce(avg(aov), 0) AS mean_yearly_order_value,
       (SELECT count(DISTINCT customer_id) FROM order_header) AS unique_customers,
       (SELECT coalesce(CAST(sum(total_due) AS DOUBLE) / count(total_due), 0) FROM order_header)
         AS avg_order_value
FROM y
"""

TOP_PRODUCTS_SQL = """
SELECT product_name, category_name, sum(line_total) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(*) AS order_line_count,
       CAST(sum(unit_price) AS DOUBLE) / count(unit_price) AS avg_unit_price
FROM ({fact}) f WHERE category_name IS NOT NULL
GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 50
"""

TOP_CUSTOMERS_SQL = """
SELECT customer_id, sum(total_due) AS total_spent, count(*) AS order_count
FROM order_header WHERE customer_id IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""

LIMIT_ROWS_SQL = """
SELECT * FROM order_header
ORDER BY order_id NULLS FIRST, customer_id NULLS FIRST, sales_person_id NULLS FIRST,
         order_date NULLS FIRST, status NULLS FIRST, online_order NULLS FIRST, subtotal NULLS FIRST,
         tax_amt NULLS FIRST, freight NULLS FIRST, total_due NULLS FIRST, comment NULLS FIRST,
         modified_at NULLS FIRST
LIMIT 10
"""

UNCATEGORISED_SALES_SQL = """
SELECT CAST(year(h.order_date) AS INTEGER) AS year, CAST(month(h.order_date) AS INTEGER) AS month,
       CASE WHEN p.product_id IS NULL THEN 'unknown_product'
            WHEN p.subcategory_id IS NULL THEN 'no_subcategory'
            WHEN s.subcategory_id IS NULL THEN 'unknown_subcategory'
            ELSE 'unknown_category' END AS reason,
       count(*) AS line_count, sum(l.line_total) AS revenue
FROM order_line l
JOIN order_header h ON l.order_id = h.order_id
LEFT JOIN product p ON l.product_id = p.product_id
LEFT JOIN subcategory s ON p.subcategory_id = s.subcategory_id
LEFT JOIN category c ON s.category_id = c.category_id
WHERE c.category_name IS NULL
GROUP BY 1, 2, 3 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3
"""

REVENUE_RECONCILIATION_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_header WHERE order_date IS NOT NULL),
     l AS (SELECT order_id, sum(line_total) AS line_sum
           FROM (SELECT DISTINCT * FROM order_line) GROUP BY 1),
     j AS (SELECT o.order_date, o.subtotal, coalesce(l.line_sum, 0) AS line_sum
           FROM o LEFT JOIN l ON o.order_id = l.order_id)
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       sum(subtotal) AS header_subtotal, sum(line_sum) AS line_revenue,
       sum(subtotal) - sum(line_sum) AS difference,
       count(*) FILTER (WHERE abs(subtotal - line_sum) > 0.01) AS orders_mismatched
FROM j GROUP BY 1, 2 ORDER BY 1, 2
"""

# The fact-based statements read the fact as a subquery.

SALES_BY_CATEGORY_MONTH_SQL = SALES_BY_CATEGORY_MONTH_SQL.format(fact=_FACT_SQL)
SALES_BY_CATEGORY_YEAR_SQL = SALES_BY_CATEGORY_YEAR_SQL.format(fact=_FACT_SQL)
CATEGORY_YEAR_ORDERS_SQL = CATEGORY_YEAR_ORDERS_SQL.format(fact=_FACT_SQL)
TOP_PRODUCTS_SQL = TOP_PRODUCTS_SQL.format(fact=_FACT_SQL)

SALES_BY_TERRITORY_YEAR_SQL = """
SELECT CAST(year(h.order_date) AS INTEGER) AS year, c.territory_id, sum(h.total_due) AS total_revenue,
       count(*) AS order_count, count(DISTINCT h.customer_id) AS unique_customers
FROM order_header h LEFT JOIN customer_dim c ON h.customer_id = c.customer_id
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

CHANNEL_MONTH_SQL = """
WITH per AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
         CASE WHEN online_order THEN 'online' ELSE 'reseller' END AS channel,
         sum(total_due) AS revenue, count(*) AS order_count
  FROM order_header WHERE order_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT year, month, channel, revenue, order_count,
       CASE WHEN sum(revenue) OVER (PARTITION BY year, month) <> 0 THEN
         CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY year, month) AS DOUBLE) END
         AS revenue_share
FROM per ORDER BY 1, 2, 3
"""

ORDER_STATUS_MONTH_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CASE WHEN status BETWEEN 1 AND 4 THEN 'open' WHEN status = 5 THEN 'shipped'
            WHEN status = 6 THEN 'cancelled' ELSE 'unknown' END AS status,
       count(*) AS order_count, sum(total_due) AS revenue
FROM order_header GROUP BY 1, 2, 3 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3
"""

PRODUCT_MARGIN_SQL = """
WITH c AS (
  SELECT l.product_id, p.product_name, cat.category_name, l.line_total, l.quantity * p.standard_cost AS cost
  FROM order_line l
  JOIN product p ON l.product_id = p.product_id
  JOIN subcategory s ON p.subcategory_id = s.subcategory_id
  JOIN category cat ON s.category_id = cat.category_id
  WHERE l.order_id IN (SELECT order_id FROM order_header))
SELECT product_id, product_name, category_name, sum(line_total) AS revenue, sum(cost) AS cost,
       sum(line_total) - sum(cost) AS margin,
       CASE WHEN sum(line_total) <> 0 THEN
         CAST(sum(line_total) - sum(cost) AS DOUBLE) / CAST(sum(line_total) AS DOUBLE) * 100 END AS margin_pct
FROM c GROUP BY 1, 2, 3 ORDER BY margin DESC, product_id
"""

SALES_BY_PERSON_YEAR_SQL = """
SELECT sales_person_id, CAST(year(order_date) AS INTEGER) AS year, sum(total_due) AS total_revenue,
       count(*) AS order_count, count(DISTINCT customer_id) AS unique_customers
FROM order_header WHERE sales_person_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

CUSTOMER_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month FROM order_header
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
     f AS (SELECT customer_id, min(month) AS cohort FROM a GROUP BY 1)
SELECT CAST(f.cohort AS DATE) AS cohort, CAST(datediff('month', f.cohort, a.month) AS INTEGER) AS months_since,
       count(*) AS active_customers
FROM a JOIN f USING (customer_id) GROUP BY 1, 2 ORDER BY 1, 2
"""

CATEGORY_CHANNEL_YEAR_SQL = """
SELECT CAST(year(h.order_date) AS INTEGER) AS year, c.category_name,
       CASE WHEN h.online_order THEN 'online' ELSE 'reseller' END AS channel,
       sum(l.line_total) AS total_revenue, count(*) AS order_line_count
FROM order_line l
JOIN order_header h ON l.order_id = h.order_id
JOIN product p ON l.product_id = p.product_id
JOIN subcategory s ON p.subcategory_id = s.subcategory_id
JOIN category c ON s.category_id = c.category_id
GROUP BY 1, 2, 3 ORDER BY 1 NULLS FIRST, 2, 3
"""
