"""Connected components of a link table, by alternating star contractions.

Each step points every node at the smallest neighbour it knows; after a few
steps every node hangs directly under the smallest node of its component. Only
the links move through Spark: no component is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.session import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("_l")).select("_l.*")


def _contract(pairs: DataFrame, keep_larger: bool) -> DataFrame:
    """Link each chosen neighbour of a node, and the node, to the node's smallest neighbour.

    The minima are stored before the join, so that the join sees two plain
    tables and adaptive execution can split a node with very many links.
    """
    least = stored(pairs.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root")), "component-minima")
    chosen = pairs.where(F.col("other") > F.col("node")) if keep_larger else pairs
    out = chosen.join(least, "node").select(F.col("other").alias("b"), F.col("root").alias("a"))
    if not keep_larger:
        out = out.unionByName(least.select(F.col("node").alias("b"), F.col("root").alias("a")))
    return out.where(F.col("a") < F.col("b")).distinct()


def _unsettled(links: DataFrame) -> bool:
    """Whether some node still hangs under two others, or under one that hangs under a third."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("b").alias("node"), F.lit(1).alias("above"), F.lit(0).alias("below")),
        F.struct(F.col("a").alias("node"), F.lit(0).alias("above"), F.lit(1).alias("below")))).alias("_e")).select("_e.*")
    per_node = ends.groupBy("node").agg(F.sum("above").alias("above"), F.max("below").alias("below"))
    return bool(per_node.where(F.col("above") + F.col("below") > 1).where("above > 0").limit(1).count())


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach: ``(node, component)``.

    ``links`` has two long columns ``a`` and ``b``. Links with a null end and
    links of a node to itself are ignored; repeated links count once. Nodes
    without a link do not appear.
    """
    current = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                     .where("a < b").distinct(), "component-links")
    while True:
        larger = _contract(_both_ways(current), keep_larger=True)
        # The links now point from larger to smaller nodes, as the second contraction needs them.
        smaller = _contract(larger.select(F.col("b").alias("node"), F.col("a").alias("other")), keep_larger=False)
        current = stored(smaller, "component-links")
        if not _unsettled(current):
            return current.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
                current.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
