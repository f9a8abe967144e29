"""How long customers take to come back, as a survival curve."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AS_OF = dt.date(2026, 1, 1)


def time_to_next_order(order_header: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Share of waits for a customer's next order that last longer than each number of days.

    Every day on which a customer orders starts a wait. It ends with the next such
    day, or is still open at ``as_of``. An open wait counts among those at risk
    for as long as it has lasted, so customers who were won lately don't look lost
    (the Kaplan-Meier estimate). One row for each length at which a return occurs.
    """
    visits = order_header.where(F.col("customer_id").isNotNull() & (F.col("order_date") < F.lit(as_of))).select("customer_id", "order_date").distinct()
    # A customer has one visit a day at most, which bounds the window of even the busiest.
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    waits = visits.select("order_date", following.alias("back")).groupBy(
        F.datediff(F.coalesce("back", F.lit(as_of)), "order_date").alias("days")).agg(
        F.count(F.lit(1)).alias("ended"), F.count("back").alias("returned"))
    # One short row for each length in days from here on.
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return (waits.withColumn("at_risk", F.sum("ended").over(longer)).where("returned > 0")
            .select("days", "at_risk", "returned", F.product(1 - F.col("returned") / F.col("at_risk")).over(shorter).alias("share_waiting"))
            .orderBy("days"))


TIME_TO_NEXT_ORDER_SQL = """
WITH v AS (SELECT DISTINCT customer_id, order_date FROM order_header WHERE customer_id IS NOT NULL AND order_date < DATE '2026-01-01'),
w AS (SELECT order_date, lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS back FROM v),
d AS (SELECT CAST(coalesce(back, DATE '2026-01-01') - order_date AS INTEGER) AS days, back IS NOT NULL AS returned FROM w),
r AS (SELECT days, count(*) AS returned, (SELECT count(*) FROM d o WHERE o.days >= d.days) AS at_risk FROM d WHERE returned GROUP BY days)
SELECT days, at_risk, returned, product(1 - returned / at_risk) OVER (ORDER BY days) AS share_waiting FROM r ORDER BY days
"""
