"""Targets, quotas and taken words of a mix, against direct calculations on made-up rows."""

import random

import pytest

from tillwise.llm.source_mixing import mix_documents, shard_quotas, source_targets

SCHEMA = "doc_id long, text string, source string, size string, name int, start int"
WEIGHTS = "source string, weight double"


def highest_quotients(targets, blocks):
    awards = dict.fromkeys(targets, 0)
    for _ in range(blocks):
        best = min(targets, key=lambda name: (-targets[name] / (2 * awards[name] + 1), name))
        awards[best] += 1
    return awards


def test_quotas_go_to_the_highest_quotients(spark):
    dice = random.Random(5)
    for n in (1, 2, 7, 30):
        targets = {f"s{i:02}": float(dice.choice([1, 5, 40, 400, 3000])) for i in range(n)}
        rows = shard_quotas(spark.createDataFrame([(k, 1, v) for k, v in targets.items()], "name string, source_size long, target double"), 4, 10).collect()
        blocks = int(sum(targets.values()) / 10 + 0.5)
        for shard in range(4):
            want = highest_quotients(targets, blocks * (shard + 1) // 4)
            assert {row.name: row.quotas[shard].high for row in rows} == want


def test_targets_stop_at_their_limit(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), ("d", 50)], "name string, source_size long")
    weights = spark.createDataFrame([("a", 5.0), ("b", 2.0), ("c", 1.0)], "name string, weight double")
    got = {row.name: row.target for row in source_targets(sizes, weights, 1.5, 2).collect()}
    # b reaches its limit only with its part of what a leaves over
    assert got == pytest.approx({"a": 200.0, "b": 2000.0, "c": 3225.0 - 2200.0, "d": 0.0})


@pytest.fixture(scope="module")
def docs(spark):
    dice = random.Random(6)
    rows = [(i, " ".join(["word"] * dice.choice([0, 3, 40, 900])), dice.choice(["a", "b", "b", "b", "", None]), "x", 1, 1) for i in range(300)]
    return spark.createDataFrame([*rows, rows[3], rows[3], (7, None, "a", "x", 1, 1), (None, "two  words\n", "b", None, None, None)], SCHEMA)


def test_mix_meets_targets_and_limits(spark, docs):
    weights = spark.createDataFrame([("a", 5.0), ("b", 1.0), ("", 2.0), (None, 2.0)], WEIGHTS)
    rows = mix_documents(docs.repartition(5), weights, block_words=16).collect()
    assert len(rows) == docs.count()
    sources = {row.source for row in rows}
    assert sources == {"a", "b", "", None}
    for source in sources:
        own = [row for row in rows if row.source == source]
        assert sum(row.size for row in own) == own[0].source_size
        assert abs(sum(row.taken for row in own) - own[0].target) <= 32
    shards = [0] * 8
    for row in rows:
        assert 0 <= row.taken <= 2 * row.size and row.taken == sum(piece.words for piece in row.pieces)
        for piece in row.pieces:
            assert 0 <= piece.first_word and piece.first_word + piece.words <= row.size
            shards[piece.shard] += piece.words
    assert max(shards) - min(shards) <= 5 * 16
    again = mix_documents(docs.repartition(2), weights, block_words=16).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))
    other = mix_documents(docs, weights, block_words=16, seed=2).collect()
    assert sorted(map(str, other)) != sorted(map(str, rows))


def test_sources_without_weight_and_empty_tables(spark, docs):
    weights = spark.createDataFrame([("a", 1.0)], WEIGHTS)
    rows = mix_documents(docs, weights).collect()
    assert len(rows) == docs.count() and all(row.taken == 0 for row in rows if row.source != "a")
    assert all(row.taken == 2 * row.size for row in rows if row.source == "a")
    assert mix_documents(docs.limit(0), weights).count() == 0
