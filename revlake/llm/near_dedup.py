"""Near-duplicate documents, found by an inverted join over MinHash coordinates.

Every distinct set of word shingles is posted under its ``COORDINATES``
(coordinate, value) pairs. Two sets are compared only if they agree on at least
``MATCHES`` coordinates, which sets of similarity 0.75 miss about once in
100,000 pairs. Sorting the postings of a set from rare to frequent and keeping
just the prefix that any such partner must meet skips the crowded values.

Surviving pairs are confirmed on the full shingle sets. A crowded value does not
link all its members with each other. They first meet its hub, the member that
shares most coordinates with others; only members that stay outside the hub's
component are then compared with the rest, unless counts of shared shingles rule
that out. So a group of near copies costs about one comparison per copy, and no
link between different components is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.operators.components import connected_components
from revlake.session import sized_broadcast, small_python_batches, stored

SHINGLE_WORDS = 5
COORDINATES = 64
MATCHES = 32
# Link when 100 * shared >= PERCENT * union.
PERCENT = 75
# One long id per row.
ID_BROADCAST_ROWS = 2_000_000
# Sets outside a component that one task compares with the component's members.
BLOCK_SETS = 256

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = (np.random.default_rng(2024).integers(0, 2**31, COORDINATES, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    Words are runs without ASCII white space, with A-Z lower-cased. A text of
    fewer than five words is one shingle; one without words has none.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    w = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(w))
    h = np.full(len(w) - width + 1, width, np.uint64)
    for j in range(width):
        h = (h ^ (h >> np.uint64(31))) * _MIX + w[j:len(w) - width + 1 + j]
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return np.unique(h ^ (h >> np.uint64(32)))


def signature(hashes: np.ndarray) -> np.ndarray:
    """MinHash values, one per coordinate, as 32-bit integers."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = [(short[at:at + 8192] * _FACTORS).min(1) for at in range(0, len(short), 8192)]
    return np.min(least, axis=0).view(np.int32)


def _profiles(documents: DataFrame) -> DataFrame:
    """Shingle count, digest of the shingle set and MinHash values of each document."""
    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "n_shingles": [len(s) for s in sets],
                "set_key": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                "minima": [signature(s) if len(s) else None for s in sets]})

    return small_python_batches(documents).select("doc_id", "text").mapInPandas(
        profile, "doc_id long, n_shingles long, set_key binary, minima array<int>")


def _shingle_sets(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``(rep, hashes)`` of the documents in ``ids``, made again from their texts."""
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"rep": batch["doc_id"], "hashes": [shingles(t).view(np.int64) for t in batch["text"]]})

    wanted = sized_broadcast(ids.select(F.col("rep").alias("doc_id")), ID_BROADCAST_ROWS)
    found = small_python_batches(documents).select("doc_id", "text").join(wanted, "doc_id", "left_semi")
    return found.mapInPandas(sets, "rep long, hashes array<long>")


def _postings(sets: DataFrame) -> DataFrame:
    """``(token, rep, shared)``: the prefix of each set's postings, rare values first.

    ``shared`` counts the coordinates that a set has in common with any other
    set. Partners agree on ``MATCHES`` coordinates, so they meet within the first
    ``shared - MATCHES + 1`` of them, and sets that share fewer have no partner.
    """
    tokens = (sets.select("rep", F.posexplode("minima").alias("at", "value"))
              .select("rep", F.shiftleft(F.col("at").cast("long"), 32).bitwiseOR(
                  F.col("value").cast("long").bitwiseAND(0xFFFFFFFF)).alias("token")))
    common = stored(tokens.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1"), "dedup-tokens")
    per_set = (tokens.join(common, "token").groupBy("rep")
               .agg(F.sort_array(F.collect_list(F.struct("sets", "token"))).alias("list"))  # COORDINATES entries at most
               .withColumn("shared", F.size("list")).where(F.col("shared") >= MATCHES))
    prefix = F.slice("list", F.lit(1), F.col("shared") - MATCHES + 1)
    return stored(per_set.select("rep", "shared", F.explode(prefix).alias("_p"))
                  .select(F.col("_p.token").alias("token"), "rep", "shared"), "dedup-postings")


def _confirmed(documents: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` that agree on enough coordinates and whose full sets are similar enough."""
    side = lambda name: sets.select(F.col("rep").alias(name), F.col("minima").alias(f"m_{name}"), F.col("n_shingles").alias(f"n_{name}"))
    agree = F.aggregate(F.zip_with("m_a", "m_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x)
    likely = stored(pairs.join(side("a"), "a").join(side("b"), "b")
                    .where(100 * F.least("n_a", "n_b") >= PERCENT * F.greatest("n_a", "n_b"))
                    .where(agree >= MATCHES).select("a", "b", "n_a", "n_b"), "dedup-likely")
    ids = likely.select(F.explode(F.array("a", "b")).alias("rep")).distinct()
    full = stored(_shingle_sets(documents, stored(ids, "dedup-ids")), "dedup-sets")
    shared = F.size(F.array_intersect("h_a", "h_b"))
    return stored(likely.join(full.select(F.col("rep").alias("a"), F.col("hashes").alias("h_a")), "a")
                  .join(full.select(F.col("rep").alias("b"), F.col("hashes").alias("h_b")), "b")
                  .withColumn("both", shared)
                  .where(100 * F.col("both") >= PERCENT * (F.col("n_a") + F.col("n_b") - F.col("both")))
                  .select("a", "b"), "dedup-links")


def _hub_pairs(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The hub of each value that several sets share, and the pairs of a member with its hub."""
    hubs = stored(posts.groupBy("token").agg(F.max(F.struct("shared", (-F.col("rep")).alias("minus"))).alias("_h"), F.count("*").alias("n"))
                  .where("n > 1").select("token", (-F.col("_h.minus")).alias("hub")), "dedup-hubs")
    pairs = (posts.join(hubs, "token").where("rep != hub")
             .select(F.least("rep", "hub").alias("a"), F.greatest("rep", "hub").alias("b")).distinct())
    return hubs, pairs


def _rest_links(documents: DataFrame, posts: DataFrame, hubs: DataFrame, found: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between sets that share a posting but lie in different components so far.

    All values whose hubs lie in one component form an area, so that two sets
    meet once an area, not once a value. Similar sets share at least 3/7 of their
    summed sizes, and the shingles that a set has in common with any other set
    here bound what it can share. Where that leaves a pair open, the join
    compares the full sets, so only links leave it. The sets outside an area's
    component are dealt into blocks, each compared with the area's members by a
    task of its own.
    """
    part = lambda df, node, out: (df.join(found.select(F.col("node").alias(node), F.col("component").alias("_c")), node, "left")
                                  .withColumn(out, F.coalesce("_c", node)).drop("_c"))
    placed = part(part(posts.join(hubs, "token"), "rep", "own"), "hub", "area")
    placed = stored(placed.select("area", "rep", "own").distinct(), "dedup-placed")
    open_areas = stored(placed.where("own != area").select("area").distinct(), "dedup-open")
    members = stored(placed.join(open_areas, "area"), "dedup-members")
    full = stored(_shingle_sets(documents, stored(members.select("rep").distinct(), "dedup-ids")), "dedup-sets")
    alone = (full.select("rep", F.explode("hashes").alias("h")).groupBy("h")
             .agg(F.count("*").alias("n"), F.min("rep").alias("rep")).where("n = 1")
             .groupBy("rep").agg(F.count("*").alias("alone")))
    able = stored(full.join(alone, "rep", "left").withColumn("size", F.size("hashes"))
                  .withColumn("common", F.col("size") - F.coalesce("alone", F.lit(0)))
                  .where(100 * F.col("common") >= PERCENT * F.col("size")).select("rep", "size", "common", "hashes"), "dedup-able")
    members = stored(members.join(able.select("rep"), "rep"), "dedup-members")
    blocks = stored(members.where("own != area").groupBy("area").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks")), "dedup-blocks")
    dealt = members.join(blocks, "area")
    left = dealt.where("own != area").withColumn("block", F.pmod(F.xxhash64("rep"), "blocks"))
    right = dealt.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    left = stored(left.join(able, "rep").select("area", "block", *[F.col(c).alias(f"l_{c}") for c in ("rep", "own", "size", "common", "hashes")]), "dedup-left")
    right = stored(right.join(able, "rep").select("area", "block", "rep", "own", "size", "common", "hashes"), "dedup-right")
    both = F.col("l_size") + F.col("size")
    # Two sets outside the component meet twice; the smaller id then takes the pair.
    similar = ((F.col("l_own") != F.col("own")) & ((F.col("own") == right["area"]) | (F.col("l_rep") < F.col("rep")))
               & ((100 + PERCENT) * F.least("l_common", "common") >= PERCENT * both)
               & ((100 + PERCENT) * F.size(F.array_intersect("l_hashes", "hashes")) >= PERCENT * both))
    links = left.join(right, (left["area"] == right["area"]) & (left["block"] == right["block"]) & similar)
    return stored(links.select(F.least("l_rep", "rep").alias("a"), F.greatest("l_rep", "rep").alias("b")).distinct(), "dedup-links")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    ``component_id`` is the smallest ``doc_id`` reachable over links of
    similarity 0.75 or more, and ``kept`` marks that document. Null, empty and
    blank texts have no shingles and link with nothing. Rows that repeat a
    ``doc_id`` share its fate. A row without an id is kept, in no component.
    """
    profiles = stored(_profiles(documents), "dedup-profiles")
    sets = stored(profiles.where("set_key is not null and doc_id is not null").groupBy("set_key")
                  .agg(F.min("doc_id").alias("rep"), F.any_value("n_shingles").alias("n_shingles"),
                       F.any_value("minima").alias("minima")), "dedup-distinct")
    posts = _postings(sets)
    hubs, pairs = _hub_pairs(posts)
    links = _confirmed(documents, sets, pairs)
    found = stored(connected_components(links), "dedup-components")
    more = _rest_links(documents, posts, hubs, found)
    if more.limit(1).count():
        stars = found.select(F.col("component").alias("a"), F.col("node").alias("b"))
        found = stored(connected_components(stars.unionByName(more)), "dedup-components")
    groups = stored(sets.join(found, sets["rep"] == found["node"], "left")
                    .select("set_key", F.coalesce("component", "rep").alias("component_id")), "dedup-groups")
    return (profiles.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of near duplicates, all columns kept.

    Rows are judged by their own text, so a repeated or missing ``doc_id`` costs no
    unique text, and of equal rows one stays. A hash of id and text decides which
    row of a group that is. Null, empty and blank texts all stay.
    """
    row = F.xxhash64("doc_id", "text")
    judged = stored(near_duplicates(documents.select(row.alias("doc_id"), "text")).where("n_shingles > 0")
                    .groupBy("doc_id", "kept").agg(F.count(F.lit(1)).alias("rows")).withColumnRenamed("doc_id", "_row"), "dedup-judged")
    dropped, repeated = judged.where("not kept").select("_row"), judged.where("kept and rows > 1").select("_row")
    rest = documents.withColumn("_row", row).join(sized_broadcast(dropped, ID_BROADCAST_ROWS), "_row", "left_anti")
    again = sized_broadcast(repeated, ID_BROADCAST_ROWS)
    once = rest.join(again, "_row", "left_semi").dropDuplicates(["_row"])
    return rest.join(again, "_row", "left_anti").unionByName(once).drop("_row")
