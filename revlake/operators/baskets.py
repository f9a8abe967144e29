"""Products bought together: pairs that share orders, and how much more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.session import ensure_checkpoint_dir, sized_broadcast


def products_bought_together(order_line: DataFrame) -> DataFrame:
    """Per pair of products that share an order: orders with both, with each, and the lift.

    lift = orders_both x orders / (orders_a x orders_b): 1 where the two meet
    as often as by chance. Repeated lines and quantities make no difference.
    An order adds one row per pair of its distinct products, which combine
    before the shuffle.
    """
    ensure_checkpoint_dir(order_line.sparkSession)
    baskets = order_line.select("order_id", "product_id").distinct().checkpoint()
    orders = baskets.select("order_id").distinct().count()
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    first = baskets.withColumnRenamed("product_id", "product_a")
    second = baskets.withColumnRenamed("product_id", "product_b")
    pairs = (first.join(second, "order_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_both")))
    for side in ("a", "b"):
        pairs = pairs.join(sized_broadcast(sold.select(F.col("product_id").alias(f"product_{side}"),
                                                       F.col("n").alias(f"orders_{side}"))), f"product_{side}")
    lift = (F.col("orders_both").cast("double") * F.lit(float(orders))
            / (F.col("orders_a").cast("double") * F.col("orders_b")))
    return pairs.select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_line),
s AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_both
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_both, sa.n AS orders_a, sb.n AS orders_b,
       CAST(orders_both AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (CAST(sa.n AS DOUBLE) * sb.n) AS lift
FROM p JOIN s sa ON sa.product_id = product_a JOIN s sb ON sb.product_id = product_b
"""
