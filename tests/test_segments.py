"""Distributed positions, RFM scores and clusters against brute force and their defining laws."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F
from revlake.operators.ranking import position_before


def test_position_before_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, 1, 2, 3]), i, rng.randint(-5, 5), rng.randint(1, 4)) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, id int, v int, w int")
    out = position_before(df, ["g"], [F.desc("v"), F.asc("id")], "w", partitions=7).collect()
    by_group = defaultdict(list)
    for g, i, v, w in rows:
        by_group[g].append((-v, i, w))
    expected = {}
    for g, items in by_group.items():
        run = 0
        for _, i, w in sorted(items):
            expected[i] = run
            run += w
    assert {r.id: r._before for r in out} == expected


def _exact_scores(measures):
    n = len(measures)
    out = {}
    for cid, rec, freq, mon in measures:
        r = 1 + (5 * sum(1 for m in measures if m[1] > rec)) // n
        f = 1 + (5 * sum(1 for m in measures if m[2] < freq)) // n
        s = 1 + (5 * sum(1 for m in measures if m[3] < mon)) // n
        out[cid] = (r, f, s)
    return out
