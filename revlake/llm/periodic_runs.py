"""Periodic runs of words: stretches that repeat one phrase over and over.

Two copies of a phrase that follow each other agree, word by word, over at least
the length of the phrase. So each run holds short k-grams that occur again one
period later. The search works on seeds of that kind: for each range of periods
it indexes k-grams of the overlap that such a run must have, pairs up their
occurrences in one document, and extends a pair along its diagonal (the lag
between the two) as far as the words agree. A table of how far each diagonal is
covered keeps later seeds of the same run from being extended again.

Many documents are searched together as one array of word numbers. Each document
numbers its words anew, so that no seed and no run crosses into the next one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.llm.common import drop_clashes

LEAST_WORDS = 12
# Words searched together, and pairs of seeds held at once.
BATCH_WORDS = 1 << 19
PAIRS = 1 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, as UTF-8."""
    return text.encode("utf-8", "replace").split() if text else []


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    h = (first ^ (first >> np.uint64(32))) * _MIX + second
    return h ^ (h >> np.uint64(29))


class _Grams:
    """Hashes of the k-grams at every position, for k = 1, 3, 6, 12 and so on."""

    def __init__(self, words: np.ndarray, longest: int):
        one = _joined(words.astype(np.uint64), np.uint64(1))
        self.levels = [(1, one)]
        if len(one) >= 3:
            self.levels.append((3, _joined(_joined(one[:-2], one[1:-1]), one[2:])))
            while 2 * (k := self.levels[-1][0]) <= longest and len(last := self.levels[-1][1]) > k:
                self.levels.append((2 * k, _joined(last[:-k], last[k:])))

    def _goes_on(self, level: int, at: np.ndarray, lag: np.ndarray, length: np.ndarray, forward: bool) -> np.ndarray:
        """Whether one more gram of this level agrees beyond the ``length`` words that do so far."""
        k, grams = self.levels[level]
        start = at + length if forward else at - length - k
        inside = (start >= 0) & (start + lag < len(grams))
        return inside & (grams[np.where(inside, start, 0)] == grams[np.where(inside, start + lag, 0)])

    def agree(self, at: np.ndarray, lag: np.ndarray, forward: bool, level: int) -> np.ndarray:
        """How many words from ``at`` on (or before it) equal those ``lag`` later.

        Only pairs that agree on a gram above ``level`` are tried on all longer ones.
        """
        length, top = np.zeros(len(at), np.int64), len(self.levels) - 1
        level = min(level, top - 1)
        far = np.flatnonzero(self._goes_on(level + 1, at, lag, length, forward))
        for step in range(top, level, -1):
            more = far
            while len(more):
                more = more[self._goes_on(step, at[more], lag[more], length[more], forward)]
                length[more] += self.levels[step][0]
                if step < top:  # else the gram above would have agreed
                    break
        for step in (*range(level, 0, -1), 0, 0):
            length[self._goes_on(step, at, lag, length, forward)] += self.levels[step][0]
        return length


def _seeds(grams: np.ndarray, k: int, least: int, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs ``(position, lag)`` of equal k-grams whose lag is at least ``least`` and below ``most``.

    The first of a pair starts at a multiple of k: an overlap of 2k - 1 words holds
    a whole k-gram that does.
    """
    # Most grams occur once; a count of short hashes sets them aside before the sort.
    short = (grams >> np.uint64(43)).astype(np.int64)
    again = np.flatnonzero(np.bincount(short)[short] > 1) if len(short) else short
    number = np.unique(grams[again], return_inverse=True)[1].astype(np.int64)
    places = number * (len(grams) + most) + again
    anchors, key = again[again % k == 0], places[again % k == 0]
    places = np.sort(places)
    low, high = np.searchsorted(places, key + least), np.searchsorted(places, key + most)
    busy = np.flatnonzero(high > low)
    anchors, key, low, count = anchors[busy], key[busy], low[busy], (high - low)[busy]
    part = (np.cumsum(count) - count) // PAIRS
    for begin, end in zip(*(np.searchsorted(part, np.unique(part), side) for side in ("left", "right"))):
        n = count[begin:end]
        which = np.repeat(np.arange(begin, end), n)
        turn = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
        yield anchors[which], places[low[which] + turn] - key[which]


def _extended(grams: _Grams, level: int, at: np.ndarray, lag: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and lag of the stretches around the seeds; each stretch of a diagonal is extended once."""
    order = np.lexsort((at, lag, owner))
    at, lag, owner = at[order], lag[order], owner[order]
    diagonal = np.cumsum((np.diff(lag, prepend=lag[:1]) != 0) | (np.diff(owner, prepend=owner[:1]) != 0))
    covered = np.zeros(diagonal[-1] + 1 if len(diagonal) else 0, np.int64)
    found = []
    while len(at):
        first = np.flatnonzero(np.diff(diagonal, prepend=-1))
        a, q = at[first], lag[first]
        start, end = a - grams.agree(a, q, False, level), a + grams.agree(a, q, True, level)
        covered[diagonal[first]] = np.maximum(end, a + 1)
        found.append((start, end + q, q))
        rest = at >= covered[diagonal]
        at, lag, diagonal = at[rest], lag[rest], diagonal[rest]
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 3


def find_runs(documents: list[list[bytes]], least_words: int = LEAST_WORDS) -> pd.DataFrame:
    """Every run in each list of words: ``document`` (its place in the list), ``start``, ``length`` and ``period``.

    Sorted by document, start and period. See :func:`with_runs` for what a run is.
    """
    order = sorted(range(len(documents)), key=lambda d: len(documents[d]))  # so that longer periods search the end only
    sizes = np.array([len(documents[d]) for d in order], np.int64)
    begins = np.cumsum(sizes) - sizes
    words = np.zeros(int(sizes.sum()), np.int64)
    for d, begin in zip(order, begins.tolist()):
        # The place of a word's last occurrence is its number.
        last = dict(zip(documents[d], range(begin, begin + len(documents[d]))))
        words[begin:begin + len(documents[d])] = [last[w] for w in documents[d]]

    parts = [np.zeros((0, 3), np.int64)]
    grams = _Grams(words, int(sizes.max(initial=0)))
    for level, (k, hashes) in enumerate(grams.levels[1:], 1):
        # Periods below 12 agree over 5 words at least, longer ones over the period's length.
        least, most = (1, 12) if k == 3 else (2 * k, 4 * k)
        enough = np.flatnonzero(sizes >= max(least_words, 2 * least))
        if not len(enough):
            break
        offset = int(begins[enough[0]])
        for at, lag in _seeds(hashes[offset:], k, least, most):
            at += offset
            start, end, period = _extended(grams, level, at, lag, np.searchsorted(begins, at, "right"))
            keep = end - start >= np.maximum(least_words, 2 * period)
            parts.append(np.stack([start[keep], end[keep], period[keep]], 1))
    runs = pd.DataFrame(np.concatenate(parts), columns=["start", "end", "period"])
    # A stretch also repeats with multiples of its smallest period.
    runs = runs.groupby(["start", "end"], as_index=False)["period"].min()
    owner = np.searchsorted(begins, runs["start"].to_numpy(), "right") - 1
    return (pd.DataFrame({"document": np.array(order, np.int64)[owner], "start": runs["start"] - begins[owner],
                          "length": runs["end"] - runs["start"], "period": runs["period"]})
            .sort_values(["document", "start", "period"], ignore_index=True))


def _collapsed(words: list[bytes], runs: np.ndarray) -> str:
    """The words without the repeats: of each run (start, length, period) only the first period stays."""
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]).decode("utf-8", "replace")


def with_runs(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed``, the text without the repeats.

    A run is a stretch of at least ``least_words`` (9 or more) words and of two
    periods, with its smallest period, that no neighbouring word extends.
    ``runs`` is an array of ``(start, length, period)`` in words, by start, then
    period. Words are separated by ASCII white space and compared exactly.
    ``collapsed`` drops each word that any run holds after its first period and
    joins the rest by single spaces.

    Null, empty and blank texts have no words and no runs. All rows pass through,
    repeated ones too; existing columns of the three names are replaced.
    """
    if least_words < 9:
        raise ValueError("runs of fewer than 9 words can't be found by their repeated 3-grams")

    @F.pandas_udf("n_words long, starts array<long>, lengths array<long>, periods array<long>, collapsed string")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows: list[tuple] = []
            held, size = [], 0
            for text in [*texts, None]:
                held.append(words_of(text))
                size += len(held[-1])
                if size < BATCH_WORDS and len(rows) + len(held) <= len(texts):
                    continue
                runs = find_runs(held, least_words)
                of = {d: r[["start", "length", "period"]].to_numpy() for d, r in runs.groupby("document")}
                for d, words in enumerate(held):
                    r = of.get(d, np.zeros((0, 3), np.int64))
                    rows.append((len(words), r[:, 0], r[:, 1], r[:, 2], _collapsed(words, r)))
                held, size = [], 0
            yield pd.DataFrame(rows[:len(texts)], columns=["n_words", "starts", "lengths", "periods", "collapsed"])

    runs = F.arrays_zip(F.col("_found.starts").alias("start"), F.col("_found.lengths").alias("length"), F.col("_found.periods").alias("period"))
    return (drop_clashes(documents, "n_words", "runs", "collapsed").withColumn("_found", search(F.col("text")))
            .select("*", F.col("_found.n_words").alias("n_words"), runs.alias("runs"), F.col("_found.collapsed").alias("collapsed"))
            .drop("_found"))


def run_digests(documents: DataFrame) -> DataFrame:
    """``doc_id``, the number of runs, the longest run and digests of all runs and of the text without repeats."""
    found = with_runs(documents.select("doc_id", "text"))
    # Greatest length first, then smallest start and period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"), (-F.col("_longest.period")).alias("period"),
        F.floor(1000 * F.col("_longest.length") / -F.col("_longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
