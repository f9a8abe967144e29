"""Mixing sources to target weights, by budgets passed down a tree of sources.

The token budget starts at the root and is divided by weight at each level. A
source that is too small for its share, even when repeated, leaves the rest to
its siblings, and only what they can't use goes to its ancestors' siblings. Each
leaf then gives whole epochs and the first documents of one more, in an order
that a seed fixes.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlake.llm.common import drop_clashes
from revlake.session import stored

# Leaves of the source tree are planned on the driver: one short row each.
MOST_LEAVES = 200_000
BINS = 4096
BYTES_PER_TOKEN = 4


def estimated_tokens(text: Column) -> Column:
    """Tokens of a text, taken as ``BYTES_PER_TOKEN`` bytes each; a null text has none."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / BYTES_PER_TOKEN)


def divide(budget: float, weights: list[float], room: list[float]) -> list[float]:
    """Divide a budget by weight; what exceeds a child's room goes to its siblings by their weights."""
    given = [0.0] * len(weights)
    open_ = [i for i, w in enumerate(weights) if w > 0 and room[i] > 0]
    while open_ and budget > 1e-9:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if budget * weights[i] / total >= room[i] - given[i]]
        if not full:
            for i in open_:
                given[i] += budget * weights[i] / total
            return given
        for i in full:
            budget -= room[i] - given[i]
            given[i] = room[i]
        open_ = [i for i in open_ if i not in full]
    return given


def leaf_budgets(sizes: Mapping[tuple, float], weights: Mapping[tuple, float], budget: float, epochs: int) -> dict[tuple, float]:
    """Tokens to take from each leaf. ``weights`` maps a path of any depth to its weight among its siblings; 1 if absent."""
    depth = len(next(iter(sizes), ()))

    def down(prefix: tuple, share: float, leaves: dict[tuple, float]) -> dict[tuple, float]:
        if len(prefix) == depth:
            return {prefix: share}
        below: dict[tuple, dict[tuple, float]] = {}
        for path, size in leaves.items():
            below.setdefault(path[:len(prefix) + 1], {})[path] = size
        nodes = sorted(below, key=str)
        parts = divide(share, [weights.get(n, 1.0) for n in nodes], [epochs * sum(below[n].values()) for n in nodes])
        return {leaf: b for n, part in zip(nodes, parts) for leaf, b in down(n, part, below[n]).items()}

    return down((), budget, dict(sizes)) if sizes else {}


def mixed(documents: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple, float], budget: float | None = None,
          epochs: int = 2, seed: int = 17, tokens: Column | None = None) -> DataFrame:
    """``documents`` drawn to the target weights, with ``epoch`` (from 0) added.

    ``levels`` names the tree's levels from the root, each with its expression; a
    null forms a group of its own, ``None`` in a path of ``weights``. ``budget``
    defaults to all tokens of ``documents``; ``tokens`` counts those of a row, by
    default from its ``text``. No leaf is read more than ``epochs`` times or gives
    more than its budget. Documents without tokens cost nothing and come with
    each whole epoch. Repeated rows share their fate. An existing ``epoch``
    column is replaced; all others pass through under any name. An empty table
    gives an empty table.
    """
    path = F.to_json(F.array(*[c.cast("string") for c in levels.values()]))
    size = estimated_tokens(F.col("text")) if tokens is None else tokens
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"))
    narrow = stored(documents.select("doc_id", path.alias("leaf"), draw.alias("draw"), size.alias("tokens")), "mix-sizes")
    sums = narrow.groupBy("leaf").agg(F.sum("tokens").alias("tokens")).limit(MOST_LEAVES + 1).collect()
    named = {tuple(json.loads(r["leaf"])): r["leaf"] for r in sums}
    leaves = {tuple(json.loads(r["leaf"])): r["tokens"] for r in sums}
    if len(leaves) > MOST_LEAVES:
        raise ValueError(f"the source tree has more than {MOST_LEAVES} leaves")
    shares = leaf_budgets(leaves, weights, sum(leaves.values()) if budget is None else budget, epochs)
    plan = [(named[leaf], *(divmod(int(shares[leaf] + 0.5), tokens) if tokens else (epochs, 0))) for leaf, tokens in leaves.items()]
    columns = pa.schema([("leaf", pa.string()), ("whole", pa.int64()), ("rest", pa.int64())])
    # From an Arrow table, unlike from a list, Spark reads the rows without starting Python workers.
    table = pa.Table.from_pylist([dict(zip(columns.names, row)) for row in plan], columns)
    budgets = F.broadcast(documents.sparkSession.createDataFrame(table))

    # Where the running sum over the drawn order passes the rest: first the bin, then the document in it.
    bin_ = F.shiftrightunsigned("draw", 52).cast("int")
    signed = F.when(bin_ >= BINS // 2, bin_ - BINS // 2).otherwise(bin_ + BINS // 2)
    binned = narrow.withColumn("bin", signed)
    before = Window.partitionBy("leaf").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    cut = (binned.groupBy("leaf", "bin").agg(F.sum("tokens").alias("tokens"))
           .withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0))).join(budgets, "leaf")
           .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("tokens") > F.col("rest")))
           .select("leaf", "bin", "before", "rest"))
    upto = Window.partitionBy("leaf").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    stop = stored(binned.join(F.broadcast(stored(cut, "mix-cuts")), ["leaf", "bin"])
                  .withColumn("sum", F.col("before") + F.sum("tokens").over(upto)).where("sum > rest")
                  .groupBy("leaf").agg(F.min("draw").alias("stop")), "mix-stops")
    taken = (F.col("whole") + F.when(F.col("draw") < F.col("stop"), 1).otherwise(0)).cast("int")
    # Inside a struct, the documents' columns can't clash with those of the plan.
    rows = drop_clashes(documents.withColumns({"_leaf": path, "_draw": draw}), "epoch")
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("_leaf", "_draw")]
    return (rows.select(F.struct(*kept).alias("row"), F.col("_leaf").alias("leaf"), F.col("_draw").alias("draw"))
            .join(budgets, "leaf").join(F.broadcast(stop), "leaf", "left")
            .withColumn("taken", taken).where("taken > 0")
            .select("row.*", F.explode(F.sequence(F.lit(0), F.col("taken") - 1)).alias("epoch")))
