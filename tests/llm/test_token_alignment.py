"""Aligned tokens against whole encodings by both libraries, on made-up texts."""

import collections
import hashlib
import os

import pytest

from tillwise.llm.token_alignment import TokenAligner, link_statistics, token_groups

TEXTS = ["The quick brown fox", "The quick brown fox", "the  quick\n\nbrown\tfox ", "naïve café, 日本語 😀 über", None, "", " ",
         "a <|endoftext|> b", "a literal ▁ sign", "a b c　d", "<0x41> \x00 \x1f", "x" * 5000, "repeated repeated repeated"]
SCHEMA = "doc_id long, text string, block int, links string, pair int"


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def groups_of(aligner, text):
    """Cut both encodings of a whole text wherever the same bytes lie before the cut."""
    a = aligner.a.encode(" " + text, add_special_tokens=False).ids if text else []
    b = aligner.b.encode(text) if text else []
    a_ends, b_ends = ([len(b"".join(table[i] for i in ids[:to])) for to in range(len(ids) + 1)]
                      for table, ids in ((aligner.a_bytes, a), (aligner.b_bytes, b)))
    spelled = [b"".join(table[i] for i in ids) for table, ids in ((aligner.a_bytes, a), (aligner.b_bytes, b))]
    if not text or spelled != [(" " + text).encode()] * 2:
        return []
    common = [end for end in a_ends if end in b_ends]
    return [(a[a_ends.index(low):a_ends.index(high)], b[b_ends.index(low):b_ends.index(high)])
            for low, high in zip(common, common[1:])]


@pytest.fixture(scope="module")
def expected(paths):
    aligner = TokenAligner(*paths)
    return [groups_of(aligner, text) for text in TEXTS]


def written(groups):
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


def test_groups_equal_those_of_whole_texts(spark, paths, expected):
    rows = [(i, text, 1, "x", 2) for i, text in enumerate(TEXTS)]
    got = dict(token_groups(spark.createDataFrame(rows, SCHEMA), *paths).collect())
    assert got == {i: written(groups) for i, groups in enumerate(expected)}
    assert [bool(got[i]) for i in (0, 4, 5, 7, 8)] == [True, False, False, True, False]


def test_counts_equal_brute_force(spark, paths, expected):
    rows = [(i, text, 1, "x", 2) for i, text in enumerate(TEXTS)] + [(0, TEXTS[0], 1, "x", 2), (None, "The fox", 1, None, None)]
    links = [[(x, y) for a, b in groups for x in a for y in b] for groups in expected]
    fox = groups_of(TokenAligner(*paths), "The fox")
    expected, links = [*expected, expected[0], fox], [*links, links[0], [(x, y) for a, b in fox for x in a for y in b]]
    counts = collections.Counter(pair for one in links for pair in set(one))
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(highest.get(a, 0), n)
    want = [(row[0], sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(one),
             sum(counts[pair] == highest[pair[0]] for pair in one), sum(counts[pair] for pair in one),
             hashlib.sha256(written(groups).encode()).hexdigest() if groups else "")
            for row, groups, one in zip(rows, expected, links)]
    got = link_statistics(spark.createDataFrame(rows, SCHEMA).repartition(3), *paths).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_an_empty_table_has_no_rows(spark, paths):
    assert link_statistics(spark.createDataFrame([], SCHEMA), *paths).count() == 0
