"""Ranked lexical search over bit-sliced Bloom signatures.

Each document has a Bloom signature of its terms, wide enough for their number.
Signatures of equal width are stored in blocks by bit, not by document: a slice
holds one bit of all documents in its block. Combining a few slices tells which
of them may hold a term. That overestimates, so the weighted sum over a query's
terms is an upper bound of each document's score.

A search scores the documents with the highest bounds exactly. Their scores set
a limit that each result must reach, and every document whose bound reaches it
is scored exactly from its whole text. So the signatures save work and never
cost a result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlake.session import stored

RESULTS = 20
# Query texts searched together; their terms are held by every worker.
ITEMS = 5000
# Signature bits for each term of a document (up to twice as many), and bits set for a term.
BITS = 20
HASHES = 6
# A term found n times is also posted under each of these counts up to n.
COUNTS = (1, 2, 4, 8)
BLOCK_DOCUMENTS = 1024
BLOCK_BITS = 1 << 25
# Documents scored exactly to find the limit, for each result wanted.
TRIED = 5

# A-Z in lower case; ASCII characters other than letters and digits separate terms.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and any characters beyond ASCII, with A-Z in lower case."""
    return text.encode("utf-8", "replace").translate(_FOLD).split() if text else []


def length_factor(size: int | np.ndarray, documents: int, total: int) -> int | np.ndarray:
    """A document's length against the mean one, in percent, damped to a quarter."""
    return 75 + (25 * size * documents) // total


def gain(count: int | np.ndarray, factor: int | np.ndarray) -> int | np.ndarray:
    """What a term's weight is multiplied by when a document holds it ``count`` times."""
    return (1_000_000_000 * count) // (1000 * count + 12 * factor)


@dataclass(frozen=True)
class Queries:
    """Query texts as counts of numbered terms."""

    ids: list
    terms: dict[bytes, int]
    counts: list[dict[int, int]]

    @staticmethod
    def of(rows: list[tuple[object, str | None]]) -> Queries:
        """The texts of one id are one query."""
        terms: dict[bytes, int] = {}
        counts: dict[object, Counter] = {}
        for item, text in rows:
            counts.setdefault(item, Counter()).update(terms.setdefault(t, len(terms)) for t in terms_of(text))
        return Queries(list(counts), terms, list(counts.values()))


def _hashes(terms: list[bytes], least: int) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(t, least) for t in terms), np.uint64, len(terms))


def _places(hashes: np.ndarray, width: int) -> np.ndarray:
    """The ``HASHES`` signature bits of each hash; ``width`` is a power of two."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return ((hashes[:, None] + step[:, None] * np.arange(HASHES, dtype=np.uint64)) & np.uint64(width - 1)).astype(np.int64)


BLOCK = ("ids array<long>, sizes array<long>, most array<long>, width long, slices binary, "
         "documents long, total long, terms array<int>, holders array<long>")


def _blocks(rows: list[tuple[int, int, int, np.ndarray]], width: int) -> Iterator[dict]:
    """Bit-sliced signatures of documents ``(id, size, greatest count, hashes)``."""
    at_once = int(np.clip(BLOCK_BITS // width, 1, BLOCK_DOCUMENTS))
    for begin in range(0, len(rows), at_once):
        part = rows[begin:begin + at_once]
        bits = np.zeros((width, len(part)), bool)
        for d, row in enumerate(part):
            bits[_places(row[3], width), d] = True
        yield {"ids": [r[0] for r in part], "sizes": [r[1] for r in part], "most": [r[2] for r in part], "width": width,
               "slices": np.packbits(bits, axis=1).tobytes()}


def signatures(documents: DataFrame, queries: Queries) -> DataFrame:
    """Signature blocks of all documents, with the counts that the weights of the queries' terms need."""
    wanted = queries.terms

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            by_width: dict[int, list] = {}
            holders, held, total = Counter(), 0, 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                terms = terms_of(text)
                if not terms:
                    continue
                counts = Counter(terms)
                holders.update(counts.keys() & wanted.keys())
                held, total = held + 1, total + len(terms)
                if pd.isna(doc_id):
                    continue
                hashes = np.concatenate([_hashes([t for t, n in counts.items() if n >= least], least) for least in COUNTS])
                width = 1 << max(6, (BITS * len(hashes) - 1).bit_length())
                by_width.setdefault(width, []).append((int(doc_id), len(terms), max(counts.values()), hashes))
            out = [b for width, rows in by_width.items() for b in _blocks(rows, width)] or [{"ids": [], "sizes": [], "most": [], "width": 64, "slices": b""}]
            for b in out:
                b |= {"documents": 0, "total": 0, "terms": [], "holders": []}
            out[0] |= {"documents": held, "total": total, "terms": [wanted[t] for t in holders], "holders": list(holders.values())}
            for b in out:
                yield pd.DataFrame([b])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(build, BLOCK)


@dataclass(frozen=True)
class Scorer:
    """Weights of the queries' terms, for bounds and for exact scores."""

    queries: Queries
    names: list[bytes]
    weights: np.ndarray
    documents: int
    total: int

    @staticmethod
    def of(queries: Queries, blocks: DataFrame) -> Scorer:
        documents, total = blocks.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
        holders = [0] * len(queries.terms)
        counted = blocks.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).groupBy("t.terms").agg(F.sum("t.holders").alias("n"))
        for term, n in counted.collect():  # one short row for each term of the queries
            holders[term] = n
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders]
        return Scorer(queries, list(queries.terms), np.array(weights, np.int64), documents, total)

    def score(self, counts: Mapping[bytes, int], size: int, query: int) -> int:
        """The exact score, for the query at this place, of a document with ``size`` terms and these counts."""
        factor = length_factor(size, self.documents, self.total)
        return sum(int(self.weights[t]) * times * gain(n, factor)
                   for t, times in self.queries.counts[query].items() if (n := counts.get(self.names[t])))

    def bounds(self, block: object) -> np.ndarray:
        """Upper bounds of the scores of a block's documents, one row for each query."""
        docs, width = len(block.ids), int(block.width)
        slices = np.frombuffer(block.slices, np.uint8).reshape(width, -1)
        factor = length_factor(np.asarray(block.sizes, np.int64), self.documents, self.total)
        most = np.asarray(block.most, np.int64)
        bound = np.zeros((len(self.queries.ids), docs), np.int64)
        maybe, held, before = np.arange(len(self.names)), np.uint8(255), np.int64(0)
        for least, above in zip(COUNTS, (*COUNTS[1:], None)):
            places = _places(_hashes([self.names[t] for t in maybe], least), width)
            held = held & np.bitwise_and.reduce(slices[places], axis=1)
            some = held.any(1)
            maybe, held = maybe[some], held[some]
            if not len(maybe):
                break
            # What a term adds that occurs as often as these bits allow.
            best = gain(most if above is None else np.minimum(most, above - 1), factor)
            present = np.unpackbits(held, axis=1, count=docs)
            row = np.full(len(self.names), -1)
            row[maybe] = np.arange(len(maybe))
            for i, counts in enumerate(self.queries.counts):
                terms, times = np.array([*counts.items()], np.int64).reshape(-1, 2).T
                here = row[terms] >= 0
                if here.any():
                    sums = (self.weights[terms] * times)[here].astype(float) @ present[row[terms[here]]].astype(float)
                    bound[i] += sums.astype(np.int64) * (best - before)
            before = best
        return bound


PAIR = "query int, doc_id long"


def _most_likely(blocks: DataFrame, scorer: Scorer, most: int) -> DataFrame:
    """For each query and task, the ``most`` documents with the highest bounds."""
    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(scorer.queries.ids)
        for batch in batches:
            for block in batch.itertuples():
                if len(block.ids):
                    for i, bound in enumerate(scorer.bounds(block)):
                        bounds, ids = np.concatenate([best[i][0], bound]), np.concatenate([best[i][1], block.ids])
                        top = np.lexsort((ids, -bounds))[:most]
                        best[i] = bounds[top], ids[top]
        for i, (bounds, ids) in enumerate(best):
            yield pd.DataFrame({"query": i, "doc_id": ids[bounds > 0], "bound": bounds[bounds > 0]})

    order = Window.partitionBy("query").orderBy(F.desc("bound"), "doc_id")
    found = blocks.select("ids", "sizes", "most", "width", "slices").mapInPandas(pick, PAIR + ", bound long")
    return found.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= most).select("query", "doc_id")


def _not_excluded(blocks: DataFrame, scorer: Scorer, limits: dict[int, tuple[int, int]]) -> DataFrame:
    """All documents whose bound doesn't prove that they rank behind the limit ``(score, doc_id)`` of a query."""
    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                if len(block.ids):
                    for i, bound in enumerate(scorer.bounds(block)):
                        least, last = limits.get(i, (0, -1))
                        open_ = (bound > least) | ((bound == least) & (block.ids <= last))
                        if open_.any():
                            yield pd.DataFrame({"query": i, "doc_id": block.ids[open_]})

    return blocks.select("ids", "sizes", "most", "width", "slices").mapInPandas(pick, PAIR)


def _ranked(documents: DataFrame, scorer: Scorer, pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of the given pairs for each query, scored on whole texts: ``query``, ``rank``, ``doc_id``, ``score``."""
    def rescore(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, queries in zip(batch["doc_id"], batch["text"], batch["queries"]):
                terms = terms_of(text)
                counts = Counter(terms)
                rows += [(q, doc_id, scorer.score(counts, len(terms), q)) for q in queries.tolist()]
            yield pd.DataFrame(rows, columns=["query", "doc_id", "score"])

    asked = stored(pairs.distinct().groupBy("doc_id").agg(F.collect_list("query").alias("queries")), "search-asked")
    scores = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(asked, "doc_id")
              .mapInPandas(rescore, PAIR + ", score long").where("score > 0"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return stored(scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                  .select("query", "rank", "doc_id", "score"), "search-ranked")


def search(documents: DataFrame, items: DataFrame, k: int = RESULTS) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. A rare term counts more, repeats of a
    term count less each time, and long documents are held back a little. Equal
    scores rank by ``doc_id``; documents that share no weighted term with an item
    are not returned.

    Null and empty texts have no terms. Equal rows of an item count once, and
    different texts of one item together. Documents without an id count in the
    statistics but are not returned; rows that repeat an id are ranked one by one.
    An empty table on either side gives no rows.

    All documents are searched. Items are searched in sets of about ``ITEMS``.
    """
    spark = documents.sparkSession
    item = items.schema["item_id"]
    sets = max(1, -(-items.count() // ITEMS))
    results = []
    for part in range(sets):
        asked = items.where(F.pmod(F.xxhash64("item_id"), F.lit(sets)) == part).select("item_id", "text").distinct()
        queries = Queries.of(sorted(map(tuple, asked.collect()), key=str))
        blocks = stored(signatures(documents, queries), "search-signatures")
        scorer = Scorer.of(queries, blocks)
        tried = _ranked(documents, scorer, _most_likely(blocks, scorer, TRIED * k), k)
        limits = {r["query"]: (r["score"], r["doc_id"]) for r in tried.where(F.col("rank") == k).collect()}
        found = _ranked(documents, scorer, _not_excluded(blocks, scorer, limits), k)
        names = spark.createDataFrame(list(enumerate(queries.ids)), f"query int, item_id {item.dataType.simpleString()}")
        results.append(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, results)


LEXICAL_SEARCH_SQL = r"""
WITH t AS (SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                 '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
q AS (SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
tf AS (SELECT doc_id, term, count(*) AS tf FROM t GROUP BY ALL),
size AS (SELECT doc_id, count(*) AS n FROM t GROUP BY doc_id),
total AS (SELECT count(*) AS documents, sum(n)::BIGINT AS terms FROM size),
w AS (SELECT term, CAST(floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1))) AS BIGINT) AS w FROM tf, total GROUP BY term, documents),
m AS (SELECT doc_id, 75 + (25 * n * documents) // terms AS m FROM size, total),
s AS (SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 12 * m)))::BIGINT AS score
      FROM q JOIN tf USING (term) JOIN w USING (term) JOIN m USING (doc_id) GROUP BY ALL)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM s WHERE score > 0 QUALIFY rank <= 20
"""
