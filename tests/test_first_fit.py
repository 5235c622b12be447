"""Key claims in order: the round-based resolution against a sequential loop."""

import random

import pytest

from loadstone.operators.payloads import first_fit


def sequential(items):
    taken, stored = set(), {}
    for item, order, keys in sorted(items, key=lambda x: x[1]):
        ok = not (keys & taken)
        stored[item] = ok
        if ok:
            taken |= keys
    return stored


def test_chain_frees_a_later_item(spark):
    items = [(1, 1, {"a"}), (2, 2, {"a", "b"}), (3, 3, {"b"}), (4, 4, {"c"})]
    claims = spark.createDataFrame([(i, o, k) for i, o, ks in items for k in ks], "item long, ord long, key string")
    got = {r["item"]: r["stored"] for r in first_fit(claims, "item", "ord", ["key"]).collect()}
    assert got == {1: True, 2: False, 3: True, 4: True}


@pytest.mark.parametrize("seed", range(6))
def test_random_claims_match_the_sequential_loop(spark, seed):
    rng = random.Random(seed)
    n_keys = rng.choice([5, 20, 60])
    items = [(i, rng.random(), {rng.randrange(n_keys) for _ in range(rng.randint(1, 4))}) for i in range(80)]
    claims = spark.createDataFrame([(i, o, k) for i, o, ks in items for k in ks], "item long, ord double, key long")
    got = {r["item"]: r["stored"] for r in first_fit(claims, "item", "ord", ["key"]).collect()}
    assert got == sequential(items)
