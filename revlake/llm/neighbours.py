"""Approximate nearest neighbours with an inverted multi-index.

Each half of the vectors has its own codebook, and a vector lies in the cell of
its two nearest centroids. A query visits the cells in ascending summed distance,
taken from a heap, until they hold enough vectors. All vectors of the visited
cells are then ranked by their exact inner product.

The index is stored in blocks of neighbouring cells. A crowded cell fills several
blocks, so that no task holds more than one block and one block of queries.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlake.session import stored

CENTROIDS = 24
SAMPLE_VECTORS = 20_000
BLOCK_ROWS = 8192
QUERY_ROWS = 4096
# A query visits cells until they hold this share of all vectors, and so many vectors at least.
VISITED_SHARE = 0.6
LEAST_VISITED = 2000


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of both halves and how many vectors each of the cells holds."""

    first: np.ndarray
    second: np.ndarray
    counts: np.ndarray | None = None


def _kmeans(x: np.ndarray, k: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(15):
        nearest = _distances(x, centres).argmin(1)
        centres = np.array([x[nearest == c].mean(0) if (nearest == c).any() else centres[c] for c in range(len(centres))])
    return centres


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of each row to each centre."""
    return (x * x).sum(1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(1)


def fit(sample: np.ndarray) -> MultiIndex:
    half = sample.shape[1] // 2
    return MultiIndex(_kmeans(sample[:, :half], CENTROIDS, 1), _kmeans(sample[:, half:], CENTROIDS, 2))


def cells_of(x: np.ndarray, index: MultiIndex) -> np.ndarray:
    half = index.first.shape[1]
    return _distances(x[:, :half], index.first).argmin(1) * len(index.second) + _distances(x[:, half:], index.second).argmin(1)


def visited_cells(query: np.ndarray, index: MultiIndex, wanted: float, most: float) -> list[int]:
    """Cells in ascending summed distance until they hold ``wanted`` vectors; a crowded cell counts as ``most``."""
    half = index.first.shape[1]
    near, far = (_distances(q[None, :], c)[0] for q, c in ((query[:half], index.first), (query[half:], index.second)))
    rows, columns = np.argsort(near), np.argsort(far)
    heap, seen, cells, held = [(near[rows[0]] + far[columns[0]], 0, 0)], {(0, 0)}, [], 0.0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(rows[i] * len(columns) + columns[j])
        if index.counts[cell]:
            cells.append(cell)
            held += min(index.counts[cell], most)
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(rows) and b < len(columns) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(heap, (near[rows[a]] + far[columns[b]], a, b))
    return cells


def nearest_rows(queries: np.ndarray, vectors: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the ``k`` allowed vectors of largest inner product, ties to the smaller id."""
    scores = np.where(allowed, queries @ vectors.T, -np.inf)
    for q, row in enumerate(scores):
        level = -np.partition(-row, min(k, len(row)) - 1)[min(k, len(row)) - 1]
        # Products summed in one fixed order decide, so that equal vectors tie exactly.
        close = np.flatnonzero((row >= level - 1e-9 * (1 + abs(level))) & allowed[q]) if np.isfinite(level) else np.flatnonzero(allowed[q])
        exact = (vectors[close] * queries[q]).sum(1)
        best = np.lexsort((ids[close], -exact))[:k]
        yield q, close[best], exact[best]


def usable(embeddings: DataFrame) -> DataFrame:
    """Rows ``(vec_id, embedding)`` that can take part: finite, not zero, of the most common length, each id once."""
    v = F.col("embedding")
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), v.cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(v, lambda x: x != 0))
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (length["n"] if length else 0)).dropDuplicates(["vec_id"])


def search(embeddings: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest vectors found for each row that fits ``is_query`` (a condition on ``vec_id``).

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the inner product.
    A query isn't its own neighbour. Null and zero vectors, those with a null or
    non-finite component and those of an unusual length take no part. With few
    vectors, all are ranked.
    """
    spark = embeddings.sparkSession
    rows = stored(usable(embeddings), "ann-vectors")
    total, queries = rows.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    result = "query_id long, vec_id long, score double"
    if not queries:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_VECTORS).select("embedding").toPandas()["embedding"]
    books = fit(np.stack(sample.to_list()))
    n_cells = len(books.first) * len(books.second)

    @F.pandas_udf("int")
    def cell(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for v in batches:
            yield pd.Series(cells_of(np.stack(v.to_list()), books) if len(v) else [], dtype="int32")

    placed = stored(rows.withColumn("cell", cell("embedding")), "ann-cells")
    counts = np.zeros(n_cells, np.int64)
    for r in placed.groupBy("cell").count().collect():  # at most CENTROIDS x CENTROIDS rows
        counts[r["cell"]] = r["count"]
    index = MultiIndex(books.first, books.second, counts)
    first = (np.cumsum(counts) - counts) // BLOCK_ROWS
    last = np.maximum(np.cumsum(counts) - 1, 0) // BLOCK_ROWS
    wanted = max(LEAST_VISITED, VISITED_SHARE * total)
    most = 4 * counts.sum() / max(1, (counts > 0).sum())
    parts = -(-queries // QUERY_ROWS)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for vec_id, v in zip(batch["vec_id"], batch["embedding"]):
                cells = np.array(visited_cells(v, index, wanted, most))
                for block in sorted({b for c in cells for b in range(first[c], last[c] + 1)}):
                    out.append((vec_id, v, cells[(first[cells] <= block) & (last[cells] >= block)], block))
            yield pd.DataFrame(out, columns=["vec_id", "embedding", "cells", "block"])

    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    routed = (rows.where(is_query).mapInPandas(route, "vec_id long, embedding array<double>, cells array<int>, block int")
              .withColumn("part", part))
    blocks = F.broadcast(spark.createDataFrame([(c, int(first[c]), int(last[c])) for c in range(n_cells)], "cell int, first int, last int"))
    entries = (placed.join(blocks, "cell")
               .withColumn("block", (F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("last") - F.col("first") + 1)).cast("int"))
               .select("vec_id", "embedding", "cell", "block", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")))

    def rank(vectors: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if vectors.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        x, q = np.stack(vectors["embedding"].to_list()), np.stack(asked["embedding"].to_list())
        ids, own = vectors["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        visits = np.zeros((len(q), n_cells), bool)
        for i, cells in enumerate(asked["cells"]):
            visits[i, cells] = True
        allowed = visits[:, vectors["cell"].to_numpy()] & (own[:, None] != ids)
        found = [pd.DataFrame({"query_id": own[i], "vec_id": ids[best], "score": score})
                 for i, best, score in nearest_rows(q, x, allowed, ids, k) if len(best)]
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    near = entries.groupBy("block", "part").cogroup(routed.groupBy("block", "part")).applyInPandas(rank, result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
