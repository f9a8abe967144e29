"""Bottom-k fingerprints: the smallest hashes of a text's word shingles.

Fingerprints of parts merge into that of the whole, and two fingerprints
estimate how much two texts share. Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlake.llm.common import drop_clashes

SHINGLE_WORDS = 5
HASHES = 128

_SPACE = " \t\n\x0b\f\r"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, although ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def fingerprint(text: Column, k: int = HASHES) -> Column:
    """The ``k`` smallest distinct hashes of the text's shingles, ascending.

    A text of fewer than five words is one shingle. Null, empty and blank texts
    have an empty fingerprint.
    """
    words = F.split(F.lower(F.btrim(F.coalesce(text, F.lit("")), F.lit(_SPACE))), "[ \\t-\\r]+")
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    # Single elements are read in constant time, while a slice would copy the whole array each time.
    shingles = _let(hashed, lambda h: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(h) - SHINGLE_WORDS, F.lit(0))),
        lambda at: F.xxhash64(*[F.get(h, at + i) for i in range(SHINGLE_WORDS)])))
    blank = F.length(F.btrim(F.coalesce(text, F.lit("")), F.lit(_SPACE))) == 0
    none = F.array().cast("array<bigint>")
    return F.when(blank, none).otherwise(F.slice(F.sort_array(F.array_distinct(shingles)), 1, k))


def merged(a: Column, b: Column, k: int = HASHES) -> Column:
    """The fingerprint of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = HASHES) -> Column:
    """Estimated share of common shingles in all shingles of both texts; two texts without words are alike."""
    def share(both: Column) -> Column:
        common = F.size(F.array_intersect(F.array_intersect(both, a), b))
        return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))

    return _let(merged(a, b, k), share)


def distinct_shingles(a: Column, k: int = HASHES) -> Column:
    """Estimated number of distinct shingles: exact below ``k``, else from how densely the smallest hashes lie."""
    reach = (F.element_at(a, k).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / reach)


def containment(a: Column, b: Column, k: int = HASHES) -> Column:
    """Estimated share of the first text's shingles that the second one has; 1 for a first text without words.

    Only the first text's hashes up to the second one's largest can be judged.
    If there are none, the share is unknown and null.
    """
    reach = F.when(F.size(b) < k, F.lit(2**63 - 1)).otherwise(F.element_at(b, -1))
    judged = F.filter(a, lambda h: h <= reach)
    return F.when(F.size(a) == 0, 1.0).when(F.size(judged) > 0, F.size(F.array_intersect(judged, b)) / F.size(judged))


def as_text(a: Column) -> Column:
    """A fingerprint as a string, equal for equal fingerprints."""
    return F.base64(F.unhex(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")))


def with_likeness(texts: DataFrame, text: str, others: list[str]) -> DataFrame:
    """Add the fingerprints of several text columns, and how alike each is to the first.

    ``text`` gets the column ``<text>_fingerprint``, and each of ``others`` its
    own and ``near_<other>`` (0 to 1). Existing columns of these names are
    replaced; all rows pass through. Equal texts have equal fingerprints. Null,
    empty and blank texts count as equal, and as unlike any text with words.
    """
    names = [text, *others]
    given = drop_clashes(texts, *[f"{n}_fingerprint" for n in names], *[f"near_{n}" for n in others])
    printed = given.withColumns({f"_print_{i}": fingerprint(F.col(f"`{n}`")) for i, n in enumerate(names)})
    return printed.select(
        *[F.col(f"`{c}`") for c in given.columns], *[as_text(F.col(f"_print_{i}")).alias(f"{n}_fingerprint") for i, n in enumerate(names)],
        *[resemblance(F.col("_print_0"), F.col(f"_print_{i}")).alias(f"near_{n}") for i, n in enumerate(names) if i])
