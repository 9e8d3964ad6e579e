"""Every order of the filters against removing documents one filter after another, on made-up rows."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from tillwise.llm.filter_audit import audit_filters, gallop, shared, union, without

SCHEMA = "doc_id long, text string, source string, part string, marks int"


@pytest.fixture(scope="module")
def failures(spark):
    return {"A": F.length("text") < 4, "B": F.col("text").contains("b"), "C": F.col("text").contains("c")}


def test_merges_equal_sets():
    dice = random.Random(3)
    for _ in range(200):
        lists = [sorted(dice.sample(range(60), dice.randint(0, 40))) for _ in range(4)]
        assert union(lists) == sorted(set().union(*lists))
        assert shared(*lists[:2]) == sorted(set(lists[0]) & set(lists[1]))
        assert without(*lists[:2]) == sorted(set(lists[0]) - set(lists[1]))
    assert gallop([1, 3, 5, 7], 6, 0) == 3 and gallop([1, 3], 9, 1) == 2 and gallop([1, 3], 0, 1) == 1


def brute_force(rows, labels):
    firsts = {}
    for doc_id, text, *_ in rows:
        firsts[text or ""] = min(firsts.get(text or "", doc_id), doc_id)
    parts = {}
    for doc_id, text, source, *_ in rows:
        failed = {name for name, fails in (("A", text is not None and len(text) < 4), ("B", "b" in (text or "")),
                                           ("C", "c" in (text or "")), ("D", firsts[text or ""] < doc_id)) if fails}
        parts.setdefault(source or "", {})[doc_id] = failed
    found = []
    for part, docs in parts.items():
        steps, totals = [], dict.fromkeys("ABCD", 0)
        for order in itertools.permutations("ABCD"):
            left = set(docs)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in docs[i]}
                left -= gone
                totals[name] += len(gone)
                steps.append((name, part, "".join(order), step, len(left), len(gone), sum(name in f for f in docs.values()) - len(gone),
                              sum(f == {name} for f in docs.values()), sum(labels.get(i, (0, 0))[0] == 1 for i in gone),
                              sum(labels.get(i, (0, 0))[1] == 1 for i in gone)))
        found += [(*row, totals[name]) for name, *row in steps]
    return sorted(found)


def test_all_orders_equal_brute_force(spark, failures):
    dice = random.Random(4)
    rows = [(i, dice.choice([None, "", "abc", "".join(dice.choices("abcd", k=dice.randint(3, 5)))]),
             dice.choice([None, "", "web", "books"]), "x", 1) for i in dice.sample(range(10**9), 400)]
    labels = {row[0]: (dice.choice([0, 1, None]), dice.choice([0, 1])) for row in rows[::2]} | {-5: (1, 1)}
    docs = spark.createDataFrame([*rows, rows[7], (None, "abc", "web", None, None)], SCHEMA).repartition(5)
    known = spark.createDataFrame([(i, *marks) for i, marks in labels.items()], "doc_id long, quality int, toxic int")
    got = audit_filters(docs, known, failures, repeats="D").collect()
    assert sorted(map(tuple, got)) == brute_force(rows, labels)


def test_empty_tables(spark, failures):
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    assert audit_filters(spark.createDataFrame([], SCHEMA), labels, failures, repeats="D").count() == 0
    one = audit_filters(spark.createDataFrame([(1, "text", "s", "x", 1)], SCHEMA), labels.limit(0), failures, repeats="D")
    assert one.count() == one.where("kept = 1 and removed = 0 and shapley = 0").count() == 24 * 4
