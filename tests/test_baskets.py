"""Basket analysis against a brute-force count over made-up receipts."""

import itertools
import random
from collections import Counter

from tillwise.operators.baskets import frequent_product_sets, product_co_purchase_pairs


def _receipts(spark):
    rng = random.Random(11)
    rows = []
    for t in range(300):
        items = rng.sample(range(1, 13), rng.randint(1, 5))
        for p in items:
            for _ in range(rng.choice([1, 1, 2])):  # repeated lines of one product
                rows.append((t, p))
    rows.append((999, None))
    return rows, spark.createDataFrame(rows, "transaction_id long, product_id long")


def _baskets(rows):
    b = {}
    for t, p in rows:
        if p is not None:
            b.setdefault(t, set()).add(p)
    return b


def test_pairs_match_brute_force(spark):
    rows, df = _receipts(spark)
    counts = Counter()
    for items in _baskets(rows).values():
        for a, b in itertools.combinations(sorted(items), 2):
            counts[(a, b)] += 1
    want = {k: v for k, v in counts.items() if v >= 2}
    got = {(r.product_a, r.product_b): r.receipts for r in product_co_purchase_pairs(df, 2).collect()}
    assert got == want


def test_frequent_sets_match_brute_force(spark):
    rows, df = _receipts(spark)
    baskets = list(_baskets(rows).values())
    want = {}
    for size in range(2, 6):
        for combo in itertools.combinations(range(1, 13), size):
            n = sum(1 for b in baskets if set(combo) <= b)
            if n >= 5:
                want[combo] = n
    got = {tuple(r["items"]): r.receipts for r in frequent_product_sets(df, 5).collect()}
    assert got == want
