"""Product recommendations: their laws, and two groups of customers with separate tastes."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from revlake import runs
from revlake.operators.recommend import liked_products, product_recommendations, purchases
from revlake.sources.tables import Tables

HEADER, LINE = "order_id bigint, customer_id bigint", "order_id bigint, product_id bigint"


def check_laws(found, bought, k=10):
    """Full lists of new products for every buyer, with scores that never rise."""
    owned, given = defaultdict(set), defaultdict(list)
    for customer, product in bought:
        owned[customer].add(product)
    sold = set().union(*owned.values()) if owned else set()
    for customer, position, product, score in sorted(found):
        given[customer].append((position, product, score))
    for customer, products in owned.items():
        rows = given.pop(customer, [])
        assert [r[0] for r in rows] == list(range(1, min(k, len(sold - products)) + 1))
        assert len({r[1] for r in rows}) == len(rows) and {r[1] for r in rows} <= sold - products
        assert all(a[2] >= b[2] for a, b in zip(rows, rows[1:]))
    assert not given


def test_separate_tastes(spark):
    rng = random.Random(3)
    owned = {c: rng.sample(range(40 * (c % 2), 40 * (c % 2) + 40), 20) for c in range(1000)}
    header = spark.createDataFrame([(c, c) for c in owned], HEADER)
    line = spark.createDataFrame([(c, p) for c, products in owned.items() for p in products], LINE)
    catalogue = spark.range(80).withColumnRenamed("id", "product_id")
    found = [tuple(r) for r in product_recommendations(header, line, catalogue).collect()]
    check_laws(found, [(c, p) for c, products in owned.items() for p in products])
    assert all(product // 40 == customer % 2 for customer, _, product, _ in found)
    repeated = product_recommendations(header.union(header), line.union(line), catalogue.union(catalogue))
    assert sorted(tuple(r) for r in repeated.collect()) == sorted(found)


def test_few_purchases(spark):
    """One customer owns all, one shares nothing with others, one has no name, one bought an unlisted product."""
    header = spark.createDataFrame([(1, 1), (2, 2), (3, None), (4, 4), (5, 5)], HEADER)
    bought = [(1, p) for p in range(5)] + [(2, 0), (2, 1), (5, 7)]
    line = spark.createDataFrame(bought + [(3, 6), (4, 99), (8, 6)], LINE)
    catalogue = spark.range(9).withColumnRenamed("id", "product_id")
    for k in (3, 10):
        check_laws([tuple(r) for r in product_recommendations(header, line, catalogue, k=k).collect()], bought, k)
    assert product_recommendations(header.limit(0), line, catalogue).count() == 0


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_stored_orders(spark, data_root, dataset):
    t = Tables(spark, f"{data_root}/{dataset}")
    bought = [tuple(r) for r in purchases(t.order_header, t.order_line, t.product).collect()]
    check_laws([tuple(r) for r in runs.product_recommendations(spark, t.base).collect()], bought)


def test_only_purchases_are_shuffled(spark):
    """Scoring multiplies each purchase by its similar products; these rows must stay in the task that makes them."""
    bought = spark.createDataFrame([(1, 1), (1, 2), (2, 2)], "customer_id bigint, product_id bigint")
    sold = spark.createDataFrame([(1, 1), (2, 2), (3, 1)], "product_id bigint, buyers bigint")
    similar = spark.createDataFrame([(1, 2, 5), (2, 1, 5), (2, 3, 4), (1, 3, 3)], "product_id bigint, other bigint, likeness bigint")
    liked = liked_products(bought, sold, similar, 10, 7)
    assert {(r.customer_id, r.product_id, r.points, r.position) for r in liked.collect()} == {(1, 3, 7, 1), (2, 1, 5, 1), (2, 3, 4, 2)}
    assert liked._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1
