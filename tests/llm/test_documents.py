"""Corpus operators on small made-up texts, with null, empty and repeated rows."""

import collections
import os
import random
import re
import tracemalloc
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillwise.llm.components import connected_components
from tillwise.llm.decontamination import benchmark_matches, drop_contaminated
from tillwise.llm.language_model import _frequent_probes, score_texts, train_language_model
from tillwise.llm.licenses import find_licenses
from tillwise.llm.near_duplicates import drop_near_duplicates, near_duplicates, with_clusters
from tillwise.llm.packing import measured, pack_documents
from tillwise.llm.sharding import contiguous_cuts, shard_documents
from tillwise.llm.token_counts import count_tokens, prefix_counter, store_prefix_counts
from tillwise.llm.token_files import read_token_files, token_checksums, write_token_files
from tillwise.llm.toxicity import ToxicityModel, _scored_blocks, drop_toxic, score_toxicity, train_toxicity

SCHEMA = "doc_id long, text string, source string, size int, id int"


def words_of(text):
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: random words, near and exact copies, and odd rows."""
    dice = random.Random(1)
    vocabulary = ["".join(dice.choices("abcdeé", k=5)) for _ in range(300)]
    texts = [" ".join(dice.choices(vocabulary, k=dice.choice([3, 30, 120]))) for _ in range(60)]
    for text in texts[:20]:
        changed = text.split(" ")
        changed[len(changed) // 2] = "other"
        texts += [" ".join(changed), text.upper()]
    texts += [None, "", " \n", "one", "one", "x" * 20000, "a <|endoftext|> b", "  two\n\n  spaces ", "日本語 ▁ 😀"]
    table = [(i * 3, text, f"s{i % 4}", 1, 2) for i, text in enumerate(texts)]
    return [*table, table[5], table[5], (None, texts[3], None, None, None), (9, "a text under a repeated id", "s1", 1, 2)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 120)] + [(5, 5), (None, 3), (41, 60)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(10, 41), 10), **dict.fromkeys(range(100, 120), 100), 41: 41, 60: 41}


def test_near_duplicates_equal_brute_force(spark, rows, docs):
    unique = [row for row in rows if row[0] is not None and row[1] != "a text under a repeated id"]
    sets = {}
    for doc_id, text, *_ in unique:
        words = words_of(text)
        sets[doc_id] = {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()
    component = {doc_id: doc_id for doc_id in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = near_duplicates(spark.createDataFrame(unique, SCHEMA), shingle_words=4).collect()
    assert len(got) == len(unique)
    assert all(row.n_shingles == len(sets[row.doc_id]) for row in got)
    assert {row.doc_id: row.component_id for row in got} == component
    assert all(row.kept == (row.doc_id == row.component_id) for row in got)


def test_dropping_near_duplicates_keeps_one_row_of_each_group(docs, empty):
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [row.text for row in kept.collect()]
    assert "a text under a repeated id" in texts and None in texts and "" in texts
    assert len([text for text in texts if text and text.lower() == "one"]) == 1
    wordy = [" ".join(words_of(text)) for text in texts if words_of(text)]
    assert len(wordy) == len(set(wordy))
    assert drop_near_duplicates(empty).count() == 0


def test_reordered_benchmark_passages_are_found(spark, empty):
    item = "the quick brown fox jumps over the lazy dog while seven wizards boil green tea in copper pots"
    words = item.split()
    moved = " ".join(["before", *words[9:], "between them", *words[:9], "after"])
    docs = spark.createDataFrame([
        (1, "Intro. " + item.upper() + "!", "a", 1, 2), (2, moved, "a", 1, 2), (3, "the lazy dog sleeps", "a", 1, 2),
        (4, None, None, None, None), (5, "", "a", 1, 2), (6, " ".join(words[:7]), "a", 1, 2)], SCHEMA)
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "two words")], "item_id long, text string")
    got = {row.doc_id: row for row in benchmark_matches(docs, benchmark).collect()}
    assert set(got) == {1, 2} and got[2].coverage == 1.0 and len(got[2].tiles) == 2
    assert [row.doc_id for row in drop_contaminated(docs, benchmark).orderBy("doc_id").collect()] == [3, 4, 5, 6]
    assert benchmark_matches(docs, benchmark.limit(0)).count() == benchmark_matches(empty, benchmark).count() == 0


def test_token_counts_equal_the_tokenizer(docs, rows):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = count_tokens(docs, path, limit=40).collect()
    want = sorted((str(doc_id), len((text or "").encode()), len(model.encode(text or ""))) for doc_id, text, *_ in rows)
    assert sorted((str(row.doc_id), row.n_bytes, row.n_tokens) for row in got) == want
    texts = {doc_id: text or "" for doc_id, text, *_ in rows[:-4]}
    for row in got:
        if row.doc_id in texts and row.doc_id != 9 and row.over_limit:
            fitting = texts[row.doc_id].encode()[:row.fitting_bytes].decode()
            assert len(model.encode(fitting)) <= 40
    text = "Prefixes of  a text, é😀 counted\n"
    assert prefix_counter(path).counts(text) == [len(model.encode(text[:i])) for i in range(len(text) + 1)]
    assert store_prefix_counts(docs.where("text is null"), path).first().prefix_tokens == [0]


def test_token_files_round_trip(spark, docs, rows, scratch, empty):
    import numpy
    import tokenizers
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    model = tokenizers.Tokenizer.from_file(path)
    write_token_files(docs, path, f"{scratch}/ids")
    read = read_token_files(spark, f"{scratch}/ids")
    got = sorted(read.collect(), key=lambda row: row.start)
    ids = [row.doc_id for row in got]
    assert ids == sorted(ids, key=lambda doc_id: -1 if doc_id is None else doc_id) and len(ids) == len(rows)
    texts = collections.defaultdict(list)
    for doc_id, text, *_ in rows:
        texts[doc_id].append(model.encode(text or "", add_special_tokens=False).ids + [2])
    start = 0
    for row in got:
        assert row.start == start and row.n_tokens == len(row.ids) and row.ids in texts[row.doc_id]
        start += row.n_tokens
    sums = {row.start: row.ids_crc32 for row in token_checksums(read).collect()}
    assert sums == {row.start: zlib.crc32(numpy.array(row.ids, "<u4").tobytes()) for row in got}
    write_token_files(empty, path, f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_shards_are_even_and_keep_equal_texts_together(docs, rows, empty):
    got = shard_documents(docs, 4).collect()
    assert len(got) == len(rows)
    by_text, slots = collections.defaultdict(set), collections.defaultdict(list)
    for row in got:
        by_text[row.text_crc32].add(row.shard)
        slots[row.shard].append(row.slot)
    assert all(len(shards) == 1 for shards in by_text.values())
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert shard_documents(empty).count() == 0


def test_cuts_have_the_smallest_largest_part():
    dice = random.Random(2)
    for _ in range(200):
        sizes = [dice.randint(1, 9) for _ in range(dice.randint(1, 8))]
        edges = [sum(sizes[:i]) for i in range(len(sizes) + 1)]
        largest = max(b - a for a, b in zip([0, *contiguous_cuts(edges, 3)], [*contiguous_cuts(edges, 3), edges[-1]]))
        best = min(max(i, j - i, edges[-1] - j) for i in edges for j in edges if i <= j)
        assert largest == best


def test_packing_respects_room_sources_and_copies(docs, rows, empty):
    got = pack_documents(docs, capacity=2000).collect()
    sizes = collections.Counter()
    for row in got:
        sizes[row.doc_id] += row.size
    want = collections.Counter()
    for doc_id, text, *_ in rows:
        want[doc_id] += len((text or "").encode()) + 1
    assert sizes == want
    source = {row[0]: row[2] for row in rows}
    bins = collections.defaultdict(list)
    for row in got:
        bins[row.bin_id].append(row)
    for held in bins.values():
        held.sort(key=lambda row: row.bin_start)
        assert [row.bin_start for row in held] == [sum(r.size for r in held[:i]) for i in range(len(held))]
        assert sum(row.size for row in held) <= 2000
        known = [source[row.doc_id] for row in held if source[row.doc_id] and row.doc_id != 9]  # 9 has two sources
        assert len(known) == len(set(known))
    assert pack_documents(empty).count() == 0


def test_near_copies_of_different_sources_are_packed_apart(spark):
    words = [f"word{i}" for i in range(100)]
    table = [(i, " ".join([*words[:99], f"end{i}"]), f"s{i}", 1, 2) for i in range(4)] + [(9, None, "s9", 1, 2)]
    docs = with_clusters(spark.createDataFrame([*table, table[0]], SCHEMA))
    assert docs.count() == 6
    packed = pack_documents(docs, cluster="cluster").where("doc_id < 9").collect()
    assert len({row.bin_id for row in packed}) == len(packed) == 5


def test_packing_with_clusters_moves_no_texts(docs):
    sizes = with_clusters(docs, prepare=measured)
    assert "text" not in sizes.columns
    whole = pack_documents(with_clusters(docs), capacity=2000, cluster="cluster")
    assert collections.Counter(pack_documents(sizes, capacity=2000, cluster="cluster").collect()) == collections.Counter(whole.collect())


def test_license_statements_with_changed_words(spark, empty):
    text = "Code é.\nLicensed under the Apache License, Version 2.0.\nMore. This work is now licensed under the GNU General Public License version 3"
    docs = spark.createDataFrame([(1, text, "a", 1, 2), (2, "a driving license", "a", 1, 2), (3, None, "a", 1, 2)], SCHEMA)
    got = find_licenses(docs).orderBy("start").collect()
    assert [(row.doc_id, row.license, row.coverage) for row in got] == [(1, "Apache-2.0", 1.0), (1, "GPL-3.0", 1.0)]
    assert text.encode()[got[0].start:got[0].end].decode() == "Licensed under the Apache License, Version 2.0"
    assert find_licenses(empty).count() == 0


def test_gnu_notices_are_told_apart(spark):
    notice = ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} "
              "as published by the Free Software Foundation; either version {} of the License, or (at your option) any "
              "later version.")
    named = [("GPL-2.0-or-later", "General", "2"), ("GPL-3.0-or-later", "General", "3"),
             ("LGPL-2.0-or-later", "Library General", "2"), ("LGPL-2.1-or-later", "Lesser General", "2.1"),
             ("LGPL-3.0-or-later", "Lesser General", "3"), ("AGPL-3.0-or-later", "Affero General", "3")]
    table = [(i, notice.format(f"{kind} Public License", version), "a", 1, 2) for i, (_, kind, version) in enumerate(named)]
    got = find_licenses(spark.createDataFrame(table, SCHEMA)).orderBy("doc_id").collect()
    assert [row.license for row in got] == [name for name, *_ in named]


def test_misspelt_insults_are_toxic(spark):
    """The texts and insults are made up for the test."""
    dice = random.Random(3)
    calm = ["".join(dice.choices("aeiounst", k=5)) for _ in range(200)]
    table, labels = [], []
    for i in range(300):
        words = dice.choices(calm, k=40)
        if i % 3 == 0:
            words[5::12] = dice.choices(["blockhead", "nitwit", "dimbulb"], k=len(words[5::12]))
        table.append((i, " ".join(words), "a", 1, 2))
        labels.append((i, int(i % 3 == 0)))
    docs, labels = spark.createDataFrame(table, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = train_toxicity(docs, labels.where("doc_id < 200"))
    held_out = score_toxicity(docs.where("doc_id >= 200"), model).join(labels, "doc_id").collect()
    assert sum((row.score >= 0.5) == (row.toxic == 1) for row in held_out) >= 95
    odd = spark.createDataFrame([(1, " ".join(calm[:30] + ["blokhead", "nittwit", "dimmbulb"]), "a", 1, 2),
                                 (2, None, "a", 1, 2), (3, "", "a", 1, 2)], SCHEMA)
    assert [row.doc_id for row in drop_toxic(odd, model).orderBy("doc_id").collect()] == [2, 3]
    assert {row.score for row in score_toxicity(odd, train_toxicity(docs, labels.limit(0))).collect()} == {0.5}


def test_scoring_memory_is_bounded_by_small_blocks():
    """Nine MB of made-up text in one batch."""
    batch = pa.record_batch({"text": [f"word{i} and some more text {i * 7919} " * 40 for i in range(6000)]})
    model = ToxicityModel(np.zeros(1 << 19, np.float32), 0.0)
    list(_scored_blocks([batch.slice(0, 1)], model))  # tables that are kept between calls
    tracemalloc.start()
    try:
        scored = sum(len(scores) for _, scores in _scored_blocks([batch], model))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert scored == 6000 and peak < 50e6


def test_language_model_scores(docs, rows):
    import math
    got = score_texts(docs, train_language_model(docs)).collect()
    counts = collections.Counter(word for _, text, *_ in rows for word in [*words_of(text), None])
    total, distinct = sum(counts.values()), len(counts)
    base = collections.defaultdict(set)
    for doc_id, text, *_ in rows:
        share = [(counts[word] + 0.1) / (total + 0.1 * (distinct + 1)) for word in [*words_of(text), None]]
        base[doc_id].add((len(share), round(sum(map(math.log10, share)), 4)))
    assert len(got) == len(rows)
    assert all((row.n_tokens, round(row.base_score, 4)) in base[row.doc_id] for row in got)
    assert all(row.n_known == row.n_tokens and row.train_tokens == total for row in got)
    assert sum(row.score for row in got) > sum(row.base_score for row in got)


def test_a_word_has_followers_that_sum_to_one(spark):
    docs = spark.createDataFrame([(1, "a b a c a b"), (2, "b a")], "doc_id long, text string")
    model = train_language_model(docs)
    followers = spark.createDataFrame([(i, f"a {w}") for i, w in enumerate("abc")], "doc_id long, text string")
    assert model.tokens == 10 and model.distinct == 4
    assert score_texts(followers, model).where(F.col("score") > 0).count() == 0


def test_rare_pairs_count_as_much_as_frequent_ones(docs):
    """What is broadcast and how the filter is cut must not change the scores."""
    whole = score_texts(docs, train_language_model(docs)).orderBy("doc_id", "score").collect()
    model = train_language_model(docs, frequent=0.004, segment_tokens=1000)
    assert model.segments > 3 and 0 < len(model.frequent.words) < 100
    parts = score_texts(docs, model).orderBy("doc_id", "score").collect()
    assert [row[:4] for row in parts] == [row[:4] for row in whole]
    assert all(abs(a.base_score - b.base_score) < 1e-6 for a, b in zip(whole, parts))
    # the filter takes about one pair in a hundred for a more frequent one
    assert all(abs(a.score - b.score) < 0.3 + 0.01 * a.n_tokens for a, b in zip(whole, parts))


def test_open_tokens_travel_in_few_bytes():
    """Each was sent with 32 bytes, mostly hashes, which don't compress."""
    words = np.random.default_rng(1).integers(0, 1 << 20, (2, 100, 500), dtype=np.uint32)
    before, word = ([row.view(np.uint8).reshape(-1, 4).T.tobytes() for row in half] for half in words)
    batch = pa.record_batch({"row": list(range(100)), "before": before, "word": word})
    (probes,) = _frequent_probes(SimpleNamespace(value=np.zeros(1 << 20, bool)), 4)([batch])
    held = b"".join(value for name in ("row", "pair", "n") for value in probes.column(name).to_pylist())
    assert len(held) == 24 * 50_000 and len(pa.compress(held, "lz4", asbytes=True)) < 9 * 50_000
