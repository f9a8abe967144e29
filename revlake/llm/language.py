"""Language identification: the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of hashed letter trigrams. Each
language has a few centroids, found by spherical k-means, so that different
kinds of text in one language need not share a mean. A new text takes the
language of the centroid with the largest cosine, and is rejected when its
distance exceeds what texts of its length showed in the sample.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlake.llm.common import drop_clashes
from revlake.session import sized_broadcast, small_python_batches, stored

BUCKETS = 4096
CENTROIDS = 4
SAMPLE_PER_LANGUAGE = 600
# Texts to learn from in all. With more languages than this allows in full, each gives fewer.
SAMPLE_TEXTS = 30_000
# Share of the sampled texts whose distance counts as usual; the rest may be junk or mislabelled.
USUAL_SHARE = 0.99
# Where the limit lies between the largest usual distance (0) and the largest possible one (1).
REJECT_MARGIN = 0.6
# Fewer texts of a length say nothing about that length.
LEAST_BAND_TEXTS = 20
UNKNOWN = "und"

_LETTERS = re.compile(r"[^\W\d_]+")  # and number signs such as a half
# ASCII letters stay, every other ASCII byte becomes a space; bytes above 127 belong to letters of other alphabets.
_FOLD = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def has_letter(text: str | None) -> bool:
    return bool(text) and any(c.isalpha() for part in _LETTERS.finditer(text) for c in part.group())


@dataclass(frozen=True)
class LanguageModel:
    """``languages[i]`` is the language of ``centroids[i]``; ``limits[b]`` the largest distance kept in length band b."""

    languages: tuple[str, ...]
    idf: np.ndarray
    centroids: np.ndarray
    limits: np.ndarray


def _counts(text: str) -> np.ndarray:
    """Hashed letter trigrams of the whole text."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(_FOLD) + b" ", dtype=np.uint8)
    code = data[:-2].astype(np.uint32)
    code <<= 8
    code |= data[1:-1]
    code <<= 8
    code |= data[2:]
    code = code[data[1:-1] != 32]
    code *= np.uint32(2654435761)
    code >>= np.uint32(20)
    return np.bincount(code, minlength=BUCKETS)


def _vectors(texts: list[str], idf: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Unit TF-IDF vectors and the length band (power of two of the trigram count) of each text."""
    counts = np.array([_counts(t) for t in texts], dtype=np.float32).reshape(len(texts), BUCKETS)
    band = np.log2(np.maximum(counts.sum(1), 1)).astype(int)
    np.sqrt(counts, out=counts)
    if idf is not None:
        counts *= idf
    counts /= np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)
    return counts, np.minimum(band, 31)


def _spherical_kmeans(x: np.ndarray, k: int, seed: int = 7) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(12):
        nearest = (x @ centres.T).argmax(1)
        centres = np.array([x[nearest == c].sum(0) if (nearest == c).any() else centres[c] for c in range(len(centres))])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    """Learn centroids from texts of known language; texts without a letter are ignored."""
    rows = sorted((lang, t) for t, lang in zip(texts, languages) if lang is not None and has_letter(t))
    if not rows:
        return LanguageModel((), np.ones(BUCKETS, np.float32), np.zeros((0, BUCKETS), np.float32), np.full(32, 2.0))
    known = np.array([lang for lang, _ in rows], dtype=object)
    plain, band = _vectors([t for _, t in rows], None)
    idf = (np.log((1 + len(rows)) / (1 + (plain > 0).sum(0))) + 1).astype(np.float32)
    x = plain * idf
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
    names, parts = [], []
    for lang in sorted(set(known)):
        centres = _spherical_kmeans(x[known == lang], CENTROIDS)
        names += [lang] * len(centres)
        parts.append(centres)
    centroids = np.concatenate(parts).astype(np.float32)
    distance = 1 - (x @ centroids.T).max(1)
    # Short texts lie far from every centroid, so a length band can have a higher limit than the whole sample.
    usual = lambda d: np.quantile(d, USUAL_SHARE, method="lower")  # leaves out the largest distance at least
    seen = np.array([max(usual(distance), usual(distance[band == b]) if (band == b).sum() >= LEAST_BAND_TEXTS else 0.0) for b in range(32)])
    limits = seen + REJECT_MARGIN * (1 - seen)
    limits[:5] = 2.0  # below 32 trigrams a distance says nothing
    return LanguageModel(tuple(names), idf, centroids, limits)


def learn(documents: DataFrame, may_learn: Column | None = None, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``per_language`` documents of each language, or all if it has fewer, chosen by a hash of their id.

    Every language of ``documents`` is learned. If there are very many, the sample
    of each shrinks to keep to ``SAMPLE_TEXTS`` in all, but not below one document.
    """
    known = documents.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & (F.length("text") > 0))
    if may_learn is not None:
        known = known.where(may_learn)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    sizes = stored(known.groupBy("lang").agg(F.count(F.lit(1)).alias("_rows"), F.min(place).alias("_first")), "language-sizes")
    share = max(1, min(per_language, SAMPLE_TEXTS // max(1, sizes.count())))
    picked = (F.col("_rows") <= share) | (place < F.lit(float(share << 40)) / F.col("_rows")) | (place == F.col("_first"))
    rows = known.select("doc_id", "lang", "text").join(sized_broadcast(sizes), "lang").where(picked).select("lang", "text").collect()
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def with_language(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` from the whole text.

    ``lang_pred`` is ``und`` and ``score`` 0 when a text is null or has no letter,
    or when the model knows no language. Texts without a letter are rejected; a
    model that knows no language rejects no other text. Existing columns of these
    names are replaced; other columns and all rows pass through.
    """
    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            values = texts.tolist()
            rejected = np.array([not has_letter(t) for t in values], bool)
            found = np.flatnonzero(~rejected).tolist() if model.languages else []
            names, scores = np.full(len(values), UNKNOWN, dtype=object), np.zeros(len(values))
            for at in range(0, len(found), 256):
                part = found[at:at + 256]
                x, band = _vectors([values[i] for i in part], model.idf)
                cosine = x @ model.centroids.T
                best = cosine.argmax(1)
                top = np.clip(cosine[np.arange(len(part)), best].astype(float), 0.0, 1.0)
                names[part] = [model.languages[b] for b in best]
                scores[part] = top
                rejected[part] = 1 - top > model.limits[band]
            yield pd.DataFrame({"lang_pred": names, "score": scores, "rejected": rejected})

    added = ("lang_pred", "score", "rejected")
    return (small_python_batches(drop_clashes(documents, *added)).withColumn("_found", identify(F.col(text)))
            .select("*", *[F.col(f"_found.{c}").alias(c) for c in added]).drop("_found"))
