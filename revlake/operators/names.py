"""Products whose names are one name spelt differently."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.operators.components import connected_components
from revlake.session import stored

# Shorter names are too often one letter apart without meaning the same.
LEAST_TYPO_LENGTH = 8
KEYS_AT_ONCE = 100_000
# A string is a number in base _BASE, modulo a prime so large that different names don't meet.
_PRIME = 2**127 - 1
_BASE = 0x5DEECE66D1CE4E5B9


def name_core(name: str) -> str:
    """The letters and digits of a name, without case, accents, spaces and punctuation."""
    return "".join(c for c in unicodedata.normalize("NFKD", name).lower() if c.isalpha() or c.isdecimal())


def typo_keys(core: str) -> Iterator[tuple[str, bool]]:
    """Keys by which cores that are one typing error apart meet, each with whether it needs a holder.

    Blanking a letter gives a key that all cores differing in just that letter
    share. Dropping a letter, or swapping two neighbours, gives the key of
    another core as it stands, so such a key links only if some core holds it.
    The work is linear in the length of the name.
    """
    codes = [ord(c) for c in core]
    after = [0] * (len(core) + 1)
    power = [1] * (len(core) + 1)
    for i in range(len(core) - 1, -1, -1):
        power[len(core) - i] = power[len(core) - i - 1] * _BASE % _PRIME
        after[i] = (codes[i] * power[len(core) - i - 1] + after[i + 1]) % _PRIME
    whole, before = after[0], 0
    for i, code in enumerate(codes):
        weight = power[len(core) - i - 1]
        if core[i].isalpha():
            yield f"{(whole - code * weight) % _PRIME:x}", False
            yield f"{(before * weight + after[i + 1]) % _PRIME:x}", True
            if i + 1 < len(core) and core[i + 1].isalpha() and code > codes[i + 1]:
                yield f"{(whole + (codes[i + 1] - code) * (weight - power[len(core) - i - 2])) % _PRIME:x}", True
        before = (before * _BASE + code) % _PRIME


def core_key(core: str) -> str:
    """The key of a core as it stands."""
    value = 0
    for c in core:
        value = (value * _BASE + ord(c)) % _PRIME
    return f"{value:x}"


def _typo_links(cores: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between cores of one subcategory that are one typing error apart.

    ``cores`` has ``subcategory_id``, ``core`` and ``node``. All cores of a key
    are linked with one of them, so no key adds more links than it has cores.
    """
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = lambda rows: pd.DataFrame(rows, columns=["key", "needs_holder", "holds", "subcategory_id", "node"])
        for batch in batches:
            rows = []
            for subcategory, core, node in zip(batch["subcategory_id"], batch["core"], batch["node"]):
                rows.append((core_key(core), True, True, subcategory, node))
                rows += [(key, needs_holder, False, subcategory, node) for key, needs_holder in typo_keys(core)]
                if len(rows) > KEYS_AT_ONCE:
                    yield table(rows)
                    rows = []
            yield table(rows)

    posted = stored(cores.mapInPandas(keys, "key string, needs_holder boolean, holds boolean, subcategory_id long, node long")
                    .select("subcategory_id", "key", "needs_holder", "holds", "node").distinct(), "name-keys")
    group = ["subcategory_id", "key", "needs_holder"]
    centre = posted.where("holds or not needs_holder").groupBy(*group).agg(F.min("node").alias("a"))
    return posted.join(centre, group).where("a != node").select("a", F.col("node").alias("b")).distinct()


def product_name_groups(product: DataFrame) -> DataFrame:
    """Per product: ``product_id``, ``product_name``, ``group_id`` and the ``spellings`` of its group.

    Names belong together if they have the same letters and digits, whatever
    their case, accents, spaces and punctuation. Within a subcategory, names of
    eight or more letters and digits may also differ by one typing error: a
    letter too many, missing or wrong, or two neighbours swapped. Digits must
    agree, since they tell sizes and models apart. ``group_id`` is the smallest
    product id of the group. Products without a name stay alone.
    """
    core = F.pandas_udf(lambda names: names.map(name_core, na_action="ignore"), "string")
    named = product.select("product_id", "product_name", "subcategory_id", core("product_name").alias("core"))
    # A name without any letter or digit is compared as it stands.
    named = stored(named.withColumn("same", F.when(F.col("core") != "", F.concat(F.lit("c"), "core"))
                                    .otherwise(F.concat(F.lit("n"), "product_name"))), "product-names")
    nodes = stored(named.where("same is not null").groupBy("same").agg(F.min("product_id").alias("node")), "name-nodes")
    cores = (named.where((F.char_length("core") >= LEAST_TYPO_LENGTH) & F.col("subcategory_id").isNotNull())
             .select("subcategory_id", "core", "same").distinct().join(nodes, "same").select("subcategory_id", "core", "node"))
    found = connected_components(_typo_links(cores)).withColumnRenamed("component", "smallest")
    grouped = stored(named.join(nodes, "same", "left").join(found, "node", "left")
                     .select("product_id", "product_name", F.coalesce("smallest", "node", "product_id").alias("group_id")), "name-groups")
    spellings = grouped.groupBy("group_id").agg(F.count_distinct("product_name").alias("spellings"))
    return grouped.join(spellings, "group_id").select("product_id", "product_name", "group_id", "spellings")
