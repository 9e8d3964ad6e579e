"""Near-duplicate vectors against a comparison of all pairs, on made-up vectors."""

import numpy as np

from tillwise.llm.similar_vectors import _audit, similar_vectors

SCHEMA = "vec_id long, embedding array<float>, key int"


def test_links_equal_brute_force(spark):
    random = np.random.default_rng(7)
    base = random.normal(size=(300, 16))
    base[50:90] = base[50] + random.normal(size=(40, 16)) * 0.1
    base[100:110] = base[100]
    base[120] = base[121] * 3
    table = [(i, vector.tolist(), 1) for i, vector in enumerate(base.astype(np.float32))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, [1.0], 1)]
    got = {row.vec_id: row for row in similar_vectors(spark.createDataFrame(table + odd, SCHEMA)).collect()}
    assert len(got) == len(table) + len(odd)
    unit = np.array([row[1] for row in table], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95 - 1e-12
    component = np.arange(len(table))
    for _ in range(10):
        component = np.array([component[row].min() for row in linked])
    assert [got[i].n_links for i in range(300)] == (linked.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(300)] == component.tolist()
    assert all(row.kept == (row.vec_id == row.component_id) for row in got.values())
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 905))


def test_links_between_groups_that_fill_their_lists(spark):
    random = np.random.default_rng(8)
    centres = np.zeros((2, 16))
    centres[0, 0], centres[1, :2] = 1, [0.96, 0.28]
    vectors = np.repeat(centres, 30, axis=0) + random.normal(size=(60, 16)) * 1e-4
    got = similar_vectors(spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], SCHEMA)).collect()
    assert {(row.n_links, row.component_id) for row in got} == {(59, 0)}


def test_recall_counts_small_groups_as_much_as_large_ones(spark):
    random = np.random.default_rng(9)
    pairs = np.repeat(random.normal(size=(20, 16)), 2, axis=0)
    vectors = np.concatenate([np.repeat(random.normal(size=(1, 16)), 200, axis=0), pairs])
    # the large group is found, and none of the pairs
    table = [(i, 0 if i < 200 else i, v.tolist()) for i, v in enumerate(vectors)]
    recall, missed = _audit(spark.createDataFrame(table, "key long, component long, embedding array<double>"), 0.95, 0)
    assert recall < 0.1 and {frozenset(link) for link in missed} == {frozenset((i, i + 1)) for i in range(200, 240, 2)}


def test_empty_table(spark):
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
