"""Groups of differently spelt product names against a comparison of all pairs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlake.operators.names import name_core, product_name_groups
from revlake.sources.tables import read_table

PRODUCT = "product_id bigint, product_name string, subcategory_id bigint"
ROWS = [
    (9, "Trail Helmet 52", 1), (4, "trail-helmet  52", 2), (5, "Träil Helmet 52 ", 1),
    (6, "Trial Helmet 52", 1),      # two letters swapped
    (7, "Trail Helmt 52", 1),       # a letter missing
    (8, "Trail Helmex 52", 1),      # a wrong letter
    (10, "Trail Helmet 54", 1),     # another size
    (11, "Trail Helmets 52", 2), (12, "Trail Helmets 52", None),
    (13, "Trail Helm5et 2", 1),     # a digit moved: no typing error
    (20, "Lamp A", 1), (21, "Lamp B", 1),  # too short
    (30, "***", 1), (31, "***", 2), (32, "**", 1), (33, "", 1), (34, None, 1), (35, None, 1),
    (40, "Ｂottle cage", 3), (41, "BOTTLE CAGE", None), (42, "Bottle cages", 3), (43, "Bottle cagess", 3),
    (50, "山地自行车前照灯架", 4), (51, "山地自行车前照灯", 4), (52, "x" * 3000, 4), (53, "x" * 2999, 4),
]


def one_error(a: str, b: str) -> bool:
    """Whether one letter added, dropped or replaced, or two neighbours swapped, turns a into b."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    if len(a) == len(b):
        swapped = a[i:i + 2].isalpha() and a[i:i + 2] == b[i:i + 2][::-1] and a[i + 2:] == b[i + 2:]
        return swapped or (a[i].isalpha() and b[i].isalpha() and a[i + 1:] == b[i + 1:])
    short, long = sorted((a, b), key=len)
    return any(long[j].isalpha() and long[:j] + long[j + 1:] == short for j in range(len(long)))


def brute(rows):
    group = {r[0]: r[0] for r in rows}
    cores = [name_core(r[1]) if r[1] is not None else None for r in rows]
    links = []
    for i, (p, name, sub) in enumerate(rows):
        for j in range(i):
            q, other, sub2 = rows[j]
            if name is None or other is None:
                continue
            a, b = cores[i], cores[j]
            if name == other or (a == b and a) or (sub is not None and sub == sub2 and min(len(a), len(b)) >= 8 and one_error(a, b)):
                links.append((p, q))
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    names = {}
    for p, name, _ in rows:
        names.setdefault(group[p], set()).update([name] if name is not None else [])
    return sorted((p, name, group[p], len(names[group[p]])) for p, name, _ in rows)


def found(df):
    return sorted(tuple(r) for r in product_name_groups(df).collect())


def test_small_catalogue(spark):
    result = found(spark.createDataFrame(ROWS, PRODUCT))
    assert result == brute(ROWS)
    group = {r[0]: r[2] for r in result}
    assert {group[p] for p in (4, 5, 6, 7, 8, 9)} == {4}
    assert group[10] == 10 and group[13] == 13 and group[21] == 21


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_stored_catalogue(spark, data_root, dataset):
    product = read_table(spark, f"{data_root}/{dataset}", "product").select("product_id", "product_name", "subcategory_id")
    rows = [tuple(r) for r in product.distinct().collect()]
    assert found(product.distinct()) == brute(rows)
    shouted = product.distinct().withColumn("product_name", F.concat(F.lit(" "), F.translate(
        "product_name", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), F.lit("  ")))
    assert [(r[0], r[2]) for r in found(shouted)] == [(r[0], r[2]) for r in found(product.distinct())]


def test_empty_catalogue(spark):
    assert found(spark.createDataFrame([], PRODUCT)) == []
