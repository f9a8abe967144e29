"""What each customer is most likely to buy next, learnt from what customers bought so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlake.operators.ranking import position_before
from revlake.session import sized_broadcast, stored, task_count

# Similar products kept for each product; customers whose purchases lead to too few get popular ones too.
SIMILAR = 50
# Similarities are whole numbers of this fraction, so that sums don't depend on their order.
UNIT = 1_000_000
# Purchases that one task scores; each leads to SIMILAR products.
TASK_PURCHASES = 40_000
# Three long values per row.
LEADS_BROADCAST_ROWS = 1_000_000


def purchases(order_header: DataFrame, order_line: DataFrame, product: DataFrame) -> DataFrame:
    """Each known customer with each product of the catalogue that they ever bought, once."""
    lines = order_line.select("order_id", "product_id").join(sized_broadcast(product.select("product_id").distinct(), bound_by=product), "product_id", "left_semi")
    buyers = order_header.where("customer_id is not null").select("order_id", "customer_id")
    return lines.join(buyers, "order_id").select("customer_id", "product_id").distinct()


def similar_products(bought: DataFrame, sold: DataFrame, seed: int) -> DataFrame:
    """``(product_id, other, likeness)``: the products most often bought by the same customers.

    The likeness of two products is the number of customers who bought both over
    the geometric mean of the numbers who bought each.
    """
    other = bought.withColumnRenamed("product_id", "other")
    pairs = bought.join(other, "customer_id").where("product_id < other").groupBy("product_id", "other").agg(F.count(F.lit(1)).alias("both"))
    buyers = lambda name: sized_broadcast(sold.select(F.col("product_id").alias(name), F.col("buyers").alias(f"{name}_buyers")))
    likeness = F.greatest(F.lit(1), F.floor(UNIT * F.col("both") / F.sqrt(F.col("product_id_buyers").cast("double") * F.col("other_buyers"))))
    one_way = stored(pairs.join(buyers("product_id"), "product_id").join(buyers("other"), "other")
                     .select("product_id", "other", likeness.cast("long").alias("likeness")), "product-pairs")
    both_ways = one_way.unionByName(one_way.select(F.col("other").alias("product_id"), F.col("product_id").alias("other"), "likeness"))
    best = Window.partitionBy("product_id").orderBy(F.desc("likeness"), F.xxhash64("other", F.lit(seed)), "other")
    return both_ways.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= SIMILAR).drop("_n")


def liked_products(bought: DataFrame, sold: DataFrame, similar: DataFrame, k: int, seed: int) -> DataFrame:
    """The ``k`` products most like what each customer bought, without those: ``customer_id``, ``product_id``, ``points``, ``position``.

    All purchases of a customer lie in one task before each is multiplied by its
    similar products, so that only the purchases are shuffled.
    """
    # A product also leads to itself, without a likeness: that marks what the customer owns.
    itself = sold.select("product_id", F.col("product_id").alias("other"), F.lit(None).cast("long").alias("likeness"))
    leads = sized_broadcast(similar.unionByName(itself), LEADS_BROADCAST_ROWS)
    scored = (bought.repartition(task_count(bought, TASK_PURCHASES), "customer_id").join(leads, "product_id")
              .groupBy("customer_id", F.col("other").alias("product_id"))
              .agg(F.sum("likeness").alias("points"), F.bool_or(F.col("likeness").isNull()).alias("owned")).where("not owned").drop("owned"))
    rank = Window.partitionBy("customer_id").orderBy(F.desc("points"), F.xxhash64("product_id", F.lit(seed)), "product_id")
    return scored.withColumn("position", F.row_number().over(rank)).where(F.col("position") <= k)


def product_recommendations(order_header: DataFrame, order_line: DataFrame, product: DataFrame, k: int = 10, seed: int = 7) -> DataFrame:
    """The ``k`` products that each customer is most likely to buy next: ``customer_id``, ``position``, ``product_id``, ``score``.

    Candidates are products that someone bought, but not this customer. They
    score by their likeness to what the customer bought. Where that gives fewer
    than ``k``, the most popular other candidates follow with scores near 0. A
    customer gets fewer rows only if there are fewer candidates. ``seed`` decides
    between equal scores. Repeated rows and quantities make no difference.
    """
    bought = stored(purchases(order_header, order_line, product), "purchases")
    sold = stored(bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")), "products-sold")
    similar = stored(similar_products(bought, sold, seed), "similar-products")
    liked = stored(liked_products(bought, sold, similar, k, seed), "liked-products")

    # Of the k + n most popular products, a customer who bought or was given n of them lacks at least k.
    order = [F.desc("buyers"), F.xxhash64("product_id", F.lit(seed)), "product_id"]
    before = position_before(sold.withColumn("one", F.lit(1)), [], order, "one", out_col="before")
    popular = stored(before.select("product_id", (F.col("before") + 1).cast("int").alias("place")), "popular-products")
    owned = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("owned"))
    given = liked.groupBy("customer_id").agg(F.count(F.lit(1)).alias("given"))
    short = (owned.join(given, "customer_id", "left").withColumn("given", F.coalesce("given", F.lit(0))).where(F.col("given") < k)
             .select("customer_id", "given", F.explode(F.sequence(F.lit(1), (F.col("owned") + k).cast("int"))).alias("place")))
    taken = bought.unionByName(liked.select("customer_id", "product_id"))
    next_best = Window.partitionBy("customer_id").orderBy("place")
    filled = (short.join(sized_broadcast(popular), "place").join(taken, ["customer_id", "product_id"], "left_anti")
              .withColumn("position", F.col("given") + F.row_number().over(next_best)).where(F.col("position") <= k)
              .withColumn("points", 1 - F.col("place") / (F.col("place") + 1)))
    columns = ["customer_id", F.col("position").cast("int").alias("position"), "product_id", (F.col("points") / UNIT).alias("score")]
    return liked.select(columns).unionByName(filled.select(columns))
