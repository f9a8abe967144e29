"""Document quality from compression: which of two dictionaries shortens a text more?

One zstandard dictionary is trained on texts labelled good, another on texts
labelled bad. A text is compressed with both, in blocks, so that a dictionary
helps the end of a long text as much as its start. The normalised difference of
the two sizes and the compressed share of the text (which exposes endlessly
repeated words) go through a logistic curve fitted on labelled texts that
neither dictionary has seen. The result is a calibrated probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlake.llm.common import drop_clashes
from revlake.session import small_python_batches

BLOCK_BYTES = 2048
DICTIONARY_BYTES = 112_640
LEVEL = 3
SAMPLE_PER_CLASS = 3000


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the calibration curve. Without both classes, ``base`` is every text's score."""

    good: bytes = b""
    bad: bytes = b""
    weights: tuple[float, ...] = ()
    base: float = 0.5


def _blocks(text: str) -> list[bytes]:
    data = text.encode("utf-8", "replace")
    return [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]


class _Sizes:
    """Compressed sizes of a text under the good and the bad dictionary, as calibration features."""

    def __init__(self, good: bytes, bad: bytes):
        self.coders = []
        for data in (good, bad):
            shared = zstandard.ZstdCompressionDict(data)
            shared.precompute_compress(level=LEVEL)
            self.coders.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=shared, write_checksum=False, write_content_size=False, write_dict_id=False))

    def features(self, text: str) -> tuple[float, float, float, float]:
        blocks = _blocks(text)
        good, bad = (sum(len(c.compress(b)) for b in blocks) for c in self.coders)
        share = np.log(max(good, bad) / sum(map(len, blocks)))
        return 1.0, (bad - good) / max(good, bad), share, share * share


def _dictionary(texts: list[str], seen: Counter) -> bytes:
    """Train on the lines found in one sampled text only: shared passages say nothing about quality."""
    samples = []
    for text in texts:
        own = "\n".join(line for line in dict.fromkeys(text.split("\n")) if seen[line] == 1)
        samples += [b for b in _blocks(own) if len(b) > 8]
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 4)
    try:
        return zstandard.train_dictionary(max(size, 1024), samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: the texts themselves serve as the dictionary
        return b"".join(samples)[-DICTIONARY_BYTES:] or b"        "


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton steps, slightly regularised.

    A step that would fit worse is halved: where the classes hardly overlap,
    full steps can run away to a curve that rejects every text.
    """
    def loss(beta: np.ndarray) -> float:
        return weight @ np.logaddexp(0, np.where(y == 1, -1, 1) * (x @ beta)) + 5e-4 * beta @ beta

    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = np.exp(-np.logaddexp(0, -(x @ beta)))
        slope = x.T @ (weight * (y - p)) - 1e-3 * beta
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(x.shape[1])
        step = np.linalg.solve(curve, slope)
        while np.abs(step).max() >= 1e-8 and loss(beta + step) > loss(beta):
            step /= 2
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return beta


def fit(texts: list[str], labels: list[int], good_share: float | None = None) -> QualityModel:
    """Learn from labelled texts (1 good, 0 bad); ``good_share`` is the share of good ones in the whole corpus."""
    rows = [(t, y) for t, y in zip(texts, labels) if t]
    by_class = [[t for t, y in rows if y == k] for k in (0, 1)]
    share = good_share if good_share is not None else (len(by_class[1]) + 1) / (len(rows) + 2)
    if min(map(len, by_class)) < 4:
        return QualityModel(base=share)
    seen = Counter(line for part in by_class for t in part[::2] for line in set(t.split("\n")))
    bad, good = (_dictionary(part[::2], seen) for part in by_class)
    sizes = _Sizes(good, bad)
    rest = [(t, k) for k in (0, 1) for t in by_class[k][1::2]]
    y = np.array([k for _, k in rest], dtype=float)
    weight = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
    beta = _logistic(np.array([sizes.features(t) for t, _ in rest]), y, weight)
    return QualityModel(good, bad, tuple(beta), share)


def learn(documents: DataFrame, labels: DataFrame, may_learn: Column | None = None,
          per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit on at most ``per_class`` labelled documents of each class, chosen by a hash of their id.

    ``labels`` has (doc_id, quality); rows with another quality than 0 or 1 are
    ignored. ``may_learn`` is a condition on ``doc_id`` that admits training rows.
    """
    usable = labels.select("doc_id", "quality").where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    if may_learn is not None:
        usable = usable.where(may_learn)
    usable = usable.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    counts = {r["quality"]: r["count"] for r in usable.groupBy("quality").count().collect()}
    order = F.xxhash64("doc_id")
    picked = [usable.where(F.col("quality") == k).orderBy(order, "doc_id").limit(per_class) for k in (0, 1)]
    rows = (documents.select("doc_id", "text")
            .join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
            .where(F.length("text") > 0)
            .orderBy(order, "text").collect())
    share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    return fit([r["text"] for r in rows], [r["quality"] for r in rows], share)


def with_quality(documents: DataFrame, model: QualityModel, text: str = "text", out: str = "score") -> DataFrame:
    """Add ``out``: the probability that a text is good, read from the whole text.

    A null or empty text scores 0. An existing column named ``out`` is replaced;
    all other columns and rows, repeated ones included, pass through.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sizes = _Sizes(model.good, model.bad) if model.weights else None
        for texts in batches:
            if sizes is None:
                yield texts.map(lambda t: model.base if t else 0.0).astype(float)
                continue
            values = np.zeros(len(texts))
            for i, t in enumerate(texts):
                if t:
                    z = float(np.dot(sizes.features(t), model.weights))
                    values[i] = 1 / (1 + np.exp(-min(max(z, -30.0), 30.0)))
            yield pd.Series(values)

    clean = drop_clashes(documents, out) if out.lower() != text.lower() else documents
    return small_python_batches(clean).withColumn(out, score(F.col(text)))
